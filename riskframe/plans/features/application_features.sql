-- Coded flags, numbers without magic values, and ratios of those numbers. A divisor of -0 counts as 0.
WITH cleaned AS (
    SELECT source_file, sk_id_curr, target, codes.flag_own_car, codes.flag_own_realty, cnt_children,
           months_at_address, days_id_issued, flag_mobile, days_birth,
           nullif(days_employed, 365243) AS days_employed,
           nullif(amt_income_total, 117000000) AS amt_income_total,
           amt_credit, amt_annuity, amt_goods_price, cnt_fam_members,
           nullif(obs_30_cnt_social_circle, 348) AS obs_30_cnt_social_circle,
           nullif(obs_60_cnt_social_circle, 344) AS obs_60_cnt_social_circle,
           nullif(amt_req_credit_bureau_qrt, 261) AS amt_req_credit_bureau_qrt,
           car_age_years, home_area_index, ext_score_1, ext_score_2, ext_score_3, new_check_score
    FROM {stacked_applications} JOIN {factorize_categories} AS codes USING (source_file, sk_id_curr)
)
SELECT *,
       nullif(days_employed / if(days_birth = 0, 0, days_birth), 'nan'::DOUBLE) AS days_employed_perc,
       nullif(amt_income_total / if(amt_credit = 0, 0, amt_credit), 'nan'::DOUBLE) AS income_credit_perc,
       nullif(amt_income_total / if(cnt_fam_members = 0, 0, cnt_fam_members), 'nan'::DOUBLE) AS income_per_person,
       nullif(amt_annuity / if(amt_income_total = 0, 0, amt_income_total), 'nan'::DOUBLE) AS annuity_income_perc,
       nullif(amt_annuity / if(amt_credit = 0, 0, amt_credit), 'nan'::DOUBLE) AS payment_rate
FROM cleaned
