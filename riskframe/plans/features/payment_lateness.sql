-- The derived measures of every payment.
SELECT sk_id_curr, sk_id_prev, instalment_no, payment_perc, payment_diff, dpd, dbd FROM {payment_measures}
