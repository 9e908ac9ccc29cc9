-- The narrowest type of each 64-bit column of the matrix.
WITH cells AS (
    UNPIVOT (SELECT struct_pack(kind := lower(typeof(COLUMNS(*))), value := COLUMNS(*)::DOUBLE)
             FROM (SELECT * EXCLUDE source_file FROM {feature_matrix}))
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, cell.kind AS old_type, min(cell.value) AS min_value, max(cell.value) AS max_value,
       CASE WHEN old_type = 'double'
                THEN if(bool_or(isfinite(cell.value) AND abs(cell.value) > 3.4028234663852886e38), 'double', 'float')
            WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
            ELSE 'bigint'
       END AS new_type
FROM cells WHERE old_type IN ('bigint', 'double') GROUP BY column_name, old_type
