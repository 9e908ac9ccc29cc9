-- The numeric features of credit cards.
WITH cleaned AS (
    SELECT sk_id_curr, months_balance, cnt_drawings, sk_dpd,
           CASE WHEN NOT isnan(COLUMNS('^amt_(owed|card_limit|min_due|paid)'))
                THEN COLUMNS('^amt_(owed|card_limit|min_due|paid)') END,
           CASE WHEN COLUMNS('^amt_drawings') >= 0 AND NOT isnan(COLUMNS('^amt_drawings'))
                THEN COLUMNS('^amt_drawings') END
    FROM credit_card_balance
)
SELECT sk_id_curr,
       min(COLUMNS('^(months_balance|cnt_drawings|sk_dpd|amt_.*)$')) AS "cc_\1_min",
       max(COLUMNS('^(months_balance|cnt_drawings|sk_dpd|amt_.*)$')) AS "cc_\1_max",
       nullif(avg(COLUMNS('^(months_balance|cnt_drawings|sk_dpd|amt_.*)$')), 'nan'::DOUBLE) AS "cc_\1_mean",
       nullif(var_samp(COLUMNS('^(months_balance|cnt_drawings|sk_dpd|amt_.*)$')), 'nan'::DOUBLE) AS "cc_\1_var",
       coalesce(sum(COLUMNS('^(months_balance|cnt_drawings|sk_dpd)$')), 0)::BIGINT AS "cc_\1_sum",
       nullif(coalesce(sum(COLUMNS('^(amt_.*)$')), 0), 'nan'::DOUBLE) AS "cc_\1_sum",
       count(*) AS cc_count
FROM cleaned GROUP BY sk_id_curr
