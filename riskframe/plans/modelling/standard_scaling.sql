-- 64-bit values, centred and scaled by the labelled rows.
WITH cells AS (
    SELECT * FROM {raw_application_values} WHERE column_type IN ('BIGINT', 'DOUBLE')
), moments AS (
    SELECT column_name, avg(value) AS centre, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM cells WHERE target IS NOT NULL AND value IS NOT NULL GROUP BY column_name
)
SELECT source_file, sk_id_curr, column_name, (value - centre) / spread AS scaled_value
FROM cells JOIN moments USING (column_name)
