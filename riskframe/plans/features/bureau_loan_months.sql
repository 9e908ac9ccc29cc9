-- The span, number and status mix of each outside loan's monthly reports.
WITH months AS (
    SELECT sk_id_bureau, min(months_balance) AS months_balance_min, max(months_balance) AS months_balance_max,
           count(*) AS months_balance_size, histogram(coalesce(month_status, 'nan')) AS counts,
           (SELECT list_append(list_sort(list(DISTINCT month_status)), 'nan')
            FROM bureau_balance WHERE month_status <> 'nan') AS statuses
    FROM bureau_balance GROUP BY sk_id_bureau
)
SELECT sk_id_bureau, sk_id_curr, months_balance_min, months_balance_max, months_balance_size,
       [coalesce(counts[status], 0) / months_balance_size FOR status IN statuses] AS status_shares
FROM bureau LEFT JOIN months USING (sk_id_bureau)
