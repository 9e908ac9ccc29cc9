-- One row per cell of the eight loan tables, holding a text or a number. NaN is null.
WITH described AS (
    SELECT 'application_train' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM application_train
    UNION ALL BY NAME
    SELECT 'application_test' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM application_test
    UNION ALL BY NAME
    SELECT 'bureau' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM bureau
    UNION ALL BY NAME
    SELECT 'bureau_balance' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM bureau_balance
    UNION ALL BY NAME
    SELECT 'previous_application' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM previous_application
    UNION ALL BY NAME
    SELECT 'pos_cash_balance' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM pos_cash_balance
    UNION ALL BY NAME
    SELECT 'installments_payments' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM installments_payments
    UNION ALL BY NAME
    SELECT 'credit_card_balance' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM credit_card_balance
)
SELECT table_name, column_name,
       CASE cell[1] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(cell[1]) END AS column_type,
       CASE WHEN column_type = 'string' THEN cell[2] END AS text,
       CASE WHEN column_type <> 'string' THEN nullif(cell[2]::DOUBLE, 'nan'::DOUBLE) END AS number
FROM (UNPIVOT described ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE cell)
