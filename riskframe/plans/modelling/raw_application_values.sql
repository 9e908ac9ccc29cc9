-- One row per application and numeric column other than the id and target; what is not finite is null.
WITH stacked AS (
    SELECT 'train' AS source_file, * FROM application_train
    UNION ALL BY NAME SELECT 'test' AS source_file, * FROM application_test
), cells AS (
    UNPIVOT (SELECT source_file, sk_id_curr, target,
                    [try_cast(COLUMNS(* EXCLUDE (source_file, sk_id_curr, target)) AS DOUBLE)] FROM stacked)
    ON COLUMNS(* EXCLUDE (source_file, sk_id_curr, target)) INTO NAME column_name VALUE cell
), layout AS (
    SELECT column_name, column_type, row_number() OVER () AS column_no FROM (DESCRIBE application_train)
)
SELECT source_file, sk_id_curr, target, layout.*, CASE WHEN isfinite(cell[1]) THEN cell[1] END AS value
FROM cells JOIN layout USING (column_name) WHERE column_type <> 'VARCHAR'
