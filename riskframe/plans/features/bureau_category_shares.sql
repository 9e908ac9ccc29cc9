-- Shares of loan categories, and unweighted means of the loans' own shares of monthly statuses.
WITH cells AS (
    UNPIVOT (SELECT sk_id_curr, coalesce(COLUMNS(['credit_active', 'credit_kind', 'currency_code']), 'nan')
             FROM bureau)
    ON COLUMNS(* EXCLUDE sk_id_curr) INTO NAME column_name VALUE own
), loan_shares AS (
    SELECT sk_id_curr, unnest(status_shares) AS share,
           unnest((SELECT list_append(list_sort(list(DISTINCT month_status)), 'nan')
                   FROM bureau_balance WHERE month_status <> 'nan')) AS status
    FROM {bureau_loan_months}
)
SELECT sk_id_curr, 'buro_' || column_name || '_' || category || '_mean' AS feature,
       avg((own = category)::INT) AS share
FROM cells
JOIN (SELECT column_name, own AS category FROM cells UNION SELECT column_name, 'nan' FROM cells) USING (column_name)
GROUP BY ALL
UNION ALL
SELECT sk_id_curr, 'buro_month_status_' || status || '_mean_mean', avg(share) FROM loan_shares GROUP BY ALL
