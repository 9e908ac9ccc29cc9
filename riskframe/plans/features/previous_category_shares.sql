-- The share of each applicant's earlier applications in every category.
SELECT sk_id_curr, 'prev_' || column_name || '_' || category || '_mean' AS feature, avg(indicator) AS share
FROM {previous_indicators} GROUP BY ALL
