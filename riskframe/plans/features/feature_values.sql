-- The values that the loan tables give to features. Absent application indicators are 0, all others null.
SELECT sk_id_curr, feature, value, 'numeric' AS kind
FROM {feature_matrix}
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (source_file, sk_id_curr, target))))
UNION ALL SELECT sk_id_curr, feature, 1, 'category' FROM {application_one_hot}
UNION ALL SELECT *, 'category' FROM {bureau_category_shares}
UNION ALL SELECT *, 'category' FROM {previous_category_shares}
UNION ALL SELECT *, 'category' FROM {pos_cash_features} WHERE starts_with(feature, 'pos_contract_status_')
UNION ALL SELECT *, 'category' FROM {credit_card_features} WHERE starts_with(feature, 'cc_contract_status_')
