-- Training and test applications, matched by column name.
WITH stacked AS (
    SELECT 'train' AS source_file, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS source_file,
           * REPLACE (if(region_rating_client_w_city = -1, 2, region_rating_client_w_city)
                      AS region_rating_client_w_city)
    FROM application_test
)
SELECT source_file, sk_id_curr, target, contract_kind, flag_own_car, flag_own_realty, income_kind,
       education_level, household_kind, housing_kind, occupation, employer_sector, region_rating_client,
       region_rating_client_w_city, hour_appr_process_start, cnt_children, months_at_address,
       days_id_issued, flag_mobile,
       CASE WHEN NOT isnan(COLUMNS('^(days_birth|days_employed|amt_|cnt_fam|obs_|car_|home_|ext_|new_)'))
            THEN COLUMNS('^(days_birth|days_employed|amt_|cnt_fam|obs_|car_|home_|ext_|new_)') END
FROM stacked
