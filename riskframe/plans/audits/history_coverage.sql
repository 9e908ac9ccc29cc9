-- Each applicant's number of rows in every history table.
SELECT source_file, sk_id_curr, bureau_count, prev_count, pos_count, instal_count, cc_count, bureau_month_count,
       list_count([bureau_count, prev_count, pos_count, instal_count, cc_count])::INT AS history_sources
FROM {stacked_applications}
LEFT JOIN (SELECT sk_id_curr, count(*) AS bureau_count FROM bureau GROUP BY ALL) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(*) AS prev_count FROM previous_application GROUP BY ALL) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(*) AS pos_count FROM pos_cash_balance GROUP BY ALL) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(*) AS instal_count FROM installments_payments GROUP BY ALL) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(*) AS cc_count FROM credit_card_balance GROUP BY ALL) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(*) AS bureau_month_count
           FROM bureau JOIN bureau_balance USING (sk_id_bureau) GROUP BY ALL) USING (sk_id_curr)
