-- Fractional values, with gaps filled by the median of the labelled rows.
SELECT source_file, sk_id_curr, column_name, coalesce(value, fill) AS filled_value, value IS NULL AS was_missing
FROM (SELECT *, median(value) FILTER (target IS NOT NULL) OVER (PARTITION BY column_name) AS fill
      FROM {raw_application_values} WHERE column_type = 'DOUBLE')
WHERE fill IS NOT NULL
