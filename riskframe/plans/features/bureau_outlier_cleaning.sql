-- Outside loans with implausible values blanked.
SELECT sk_id_bureau, sk_id_curr,
       CASE WHEN days_credit_enddate >= -20000 THEN days_credit_enddate END AS days_credit_enddate,
       CASE WHEN days_enddate_fact >= -4000 THEN days_enddate_fact END AS days_enddate_fact,
       CASE WHEN amt_credit_max_overdue <= 1e7 THEN amt_credit_max_overdue END AS amt_credit_max_overdue,
       CASE WHEN amt_credit_sum <= 1e7 THEN amt_credit_sum END AS amt_credit_sum,
       CASE WHEN amt_credit_sum_debt <= 5e7 THEN greatest(amt_credit_sum_debt, 0) END AS amt_credit_sum_debt,
       CASE WHEN amt_annuity <= 1e7 THEN amt_annuity END AS amt_annuity
FROM (SELECT sk_id_bureau, sk_id_curr, CASE WHEN NOT isnan(COLUMNS('^(days|amt)_')) THEN COLUMNS('^(days|amt)_') END
      FROM bureau)
