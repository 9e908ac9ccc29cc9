-- One row per application and non-null category cell, with the order in which indicators stand.
WITH cells AS (
    UNPIVOT (SELECT source_file, sk_id_curr, COLUMNS(* EXCLUDE (source_file, sk_id_curr))::VARCHAR
             FROM {stacked_applications})
    ON COLUMNS(* EXCLUDE (source_file, sk_id_curr)) INTO NAME column_name VALUE category
)
SELECT *,
       list_position(['contract_kind', 'income_kind', 'education_level', 'household_kind', 'housing_kind',
                      'occupation', 'employer_sector', 'region_rating_client', 'region_rating_client_w_city',
                      'hour_appr_process_start'], column_name) AS column_no,
       CASE WHEN column_no > 7 THEN category::INT END AS number
FROM cells WHERE column_no IS NOT NULL
