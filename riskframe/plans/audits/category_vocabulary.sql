-- The ordered values of all text columns and of the applications' whole-number categories.
SELECT table_name, column_name, coalesce(text, number::BIGINT::VARCHAR) AS category,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY number, text) - 1)::INT AS category_no,
       count(*) AS row_count
FROM {loan_cells}
WHERE text IS NOT NULL
   OR (number IS NOT NULL AND starts_with(table_name, 'application_')
       AND column_name IN ('region_rating_client', 'region_rating_client_w_city', 'hour_appr_process_start'))
GROUP BY table_name, column_name, text, number
