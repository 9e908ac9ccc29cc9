-- Every application with the numeric features of its history.
SELECT * FROM {application_features}
LEFT JOIN {bureau_features} USING (sk_id_curr)
LEFT JOIN {previous_application_features} USING (sk_id_curr)
LEFT JOIN {pos_cash_statistics} USING (sk_id_curr)
LEFT JOIN {installment_features} USING (sk_id_curr)
LEFT JOIN {card_statistics} USING (sk_id_curr)
