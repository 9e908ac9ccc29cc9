-- Store and cash loan features, one row per applicant and feature.
WITH statuses AS (
    SELECT sk_id_curr, coalesce(contract_status, 'nan') AS own,
           unnest((SELECT list_distinct(list_append(list(contract_status), 'nan')) FROM pos_cash_balance)) AS status
    FROM pos_cash_balance
)
SELECT * FROM {pos_cash_statistics}
UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
UNION ALL
SELECT sk_id_curr, 'pos_contract_status_' || status || '_mean', avg((own = status)::INT) FROM statuses GROUP BY ALL
