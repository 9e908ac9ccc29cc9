-- The extremes of every numeric column.
SELECT table_name, column_name, column_type, min(number) AS min_value, max(number) AS max_value,
       count(number) AS value_count
FROM {loan_cells} WHERE column_type <> 'string' GROUP BY ALL
