-- How each history table links to its parents.
WITH children AS (
    SELECT 'bureau_balance' AS table_name, sk_id_bureau AS key, t::VARCHAR AS whole_row FROM bureau_balance AS t
    UNION ALL SELECT 'bureau', sk_id_curr, t::VARCHAR FROM bureau AS t
    UNION ALL SELECT 'previous_application', sk_id_curr, t::VARCHAR FROM previous_application AS t
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr, t::VARCHAR FROM pos_cash_balance AS t
    UNION ALL SELECT 'installments_payments', sk_id_curr, t::VARCHAR FROM installments_payments AS t
    UNION ALL SELECT 'credit_card_balance', sk_id_curr, t::VARCHAR FROM credit_card_balance AS t
), keys AS (
    SELECT table_name, key, count(*) AS n, count(DISTINCT whole_row) AS different FROM children GROUP BY ALL
), parents AS (
    SELECT 'bureau_balance' AS table_name, sk_id_bureau AS key, true AS is_parent FROM bureau
    UNION
    SELECT unnest(['bureau', 'previous_application', 'pos_cash_balance', 'installments_payments',
                   'credit_card_balance']), sk_id_curr, true
    FROM {stacked_applications}
)
SELECT table_name, if(table_name = 'bureau_balance', 'sk_id_bureau', 'sk_id_curr') AS key_column,
       coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS key_count, coalesce(max(n), 0) AS largest_key_rows,
       coalesce(sum(n) FILTER (is_parent IS NULL), 0)::BIGINT AS orphan_rows,
       count(*) - count(n) AS childless_parents, coalesce(sum(n - different), 0)::BIGINT AS repeated_rows
FROM keys FULL JOIN parents USING (table_name, key) GROUP BY ALL
