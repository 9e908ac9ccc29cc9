-- The indicators that are 1 for each application.
SELECT source_file, sk_id_curr, column_name || '_' || category AS feature,
       (dense_rank() OVER (ORDER BY column_no, number, category) - 1)::INT AS indicator_no,
       (count(DISTINCT (column_no, category)) OVER ())::INT AS indicator_count
FROM {application_categories}
