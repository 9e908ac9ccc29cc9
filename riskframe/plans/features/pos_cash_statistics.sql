-- The numeric features of store and cash loans.
SELECT sk_id_curr, max(months_balance) AS pos_months_balance_max, min(months_balance) AS pos_months_balance_min,
       count(*) AS pos_months_balance_size, max(sk_dpd) AS pos_sk_dpd_max, avg(sk_dpd) AS pos_sk_dpd_mean,
       max(sk_dpd_def) AS pos_sk_dpd_def_max, avg(sk_dpd_def) AS pos_sk_dpd_def_mean, count(*) AS pos_count
FROM pos_cash_balance GROUP BY sk_id_curr
