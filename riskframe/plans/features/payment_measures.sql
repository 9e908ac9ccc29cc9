-- Every payment with the share paid, the shortfall, and the days late and early. A divisor of -0 counts as 0.
WITH payments AS (
    SELECT sk_id_curr, sk_id_prev, instalment_no, CASE WHEN NOT isnan(COLUMNS('^(num|days|amt)_'))
      THEN COLUMNS('^(num|days|amt)_') END
    FROM installments_payments
)
SELECT *,
       CASE amt_payment / if(amt_instalment = 0, 0, amt_instalment)
            WHEN 'inf'::DOUBLE THEN 30000 WHEN 'nan'::DOUBLE THEN NULL
            ELSE amt_payment / if(amt_instalment = 0, 0, amt_instalment) END AS payment_perc,
       nullif(amt_instalment - amt_payment, 'nan'::DOUBLE) AS payment_diff,
       if(days_entry_payment > days_instalment, days_entry_payment - days_instalment, 0) AS dpd,
       if(days_instalment > days_entry_payment, days_instalment - days_entry_payment, 0) AS dbd
FROM payments
