-- Statistics of all, of active and of closed outside loans, each rolled up on its own and then joined.
WITH loans AS (
    SELECT cleaned.*, credit_active, months_balance_min, months_balance_max, months_balance_size,
           CASE WHEN NOT isnan(COLUMNS('(days_credit|_update|day_overdue|sum_overdue|_limit|_prolong)$'))
                THEN COLUMNS('(days_credit|_update|day_overdue|sum_overdue|_limit|_prolong)$') END
    FROM {bureau_outlier_cleaning} AS cleaned
    JOIN bureau USING (sk_id_bureau) JOIN {bureau_loan_months} USING (sk_id_bureau)
), segments AS (
    SELECT sk_id_curr, segment,
           min(COLUMNS('^(days_credit|days_credit_enddate|months_balance_min)$')) AS "\1_min",
           max(COLUMNS('^(days_credit|days_credit_enddate|credit_day_overdue|months_balance_max)$')) AS "\1_max",
           max(COLUMNS('^(amt_credit_sum|amt_credit_sum_debt|amt_annuity)$')) AS "\1_max",
           nullif(avg(COLUMNS('^(days_credit.*|credit_day_overdue|amt_.*|months_balance_size)$')), 'nan'::DOUBLE)
               AS "\1_mean",
           nullif(coalesce(sum(COLUMNS('^(amt_credit_sum(_debt|_limit)?|cnt_.*)$')), 0), 'nan'::DOUBLE) AS "\1_sum",
           coalesce(sum(months_balance_size), 0)::BIGINT AS months_balance_size_sum,
           nullif(var_samp(days_credit), 'nan'::DOUBLE) AS days_credit_var
    FROM (SELECT 'all' AS segment, * FROM loans UNION ALL SELECT 'only ' || credit_active, * FROM loans)
    GROUP BY sk_id_curr, segment
)
SELECT *
FROM (SELECT sk_id_curr, COLUMNS('^[^s].*') AS "buro_\0" FROM segments WHERE segment = 'all')
LEFT JOIN (SELECT sk_id_curr, COLUMNS('^[^s].*') AS "active_\0" FROM segments WHERE segment = 'only Active')
    USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, COLUMNS('^[^s].*') AS "closed_\0" FROM segments WHERE segment = 'only Closed')
    USING (sk_id_curr)
