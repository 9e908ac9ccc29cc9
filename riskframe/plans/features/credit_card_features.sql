-- Card features, one row per applicant and feature.
WITH statuses AS (
    SELECT sk_id_curr, coalesce(contract_status, 'nan') AS own,
           unnest((SELECT list_distinct(list_append(list(contract_status), 'nan')) FROM credit_card_balance))
               AS status
    FROM credit_card_balance
), status_statistics AS (
    SELECT sk_id_curr, status, min(x) AS min, max(x) AS max, avg(x) AS mean, sum(x) AS sum, var_samp(x) AS var
    FROM (SELECT *, (own = status)::DOUBLE AS x FROM statuses) GROUP BY ALL
)
SELECT * FROM {card_statistics}
UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
UNION ALL
SELECT sk_id_curr, 'cc_contract_status_' || status || '_' || statistic, feature_value
FROM status_statistics UNPIVOT INCLUDE NULLS (feature_value FOR statistic IN (min, max, mean, sum, var))
