-- Each column's type, from the cells of all well-formed records.
SELECT file_name, column_no, column_name,
       count(text) FILTER (counts) AS value_count, count(*) FILTER (counts AND text IS NULL) AS missing_count,
       CASE value_count WHEN 0 THEN 'double' WHEN count(whole) FILTER (counts) THEN 'bigint'
                        WHEN count(number) FILTER (counts) THEN 'double' ELSE 'string' END AS inferred_type
FROM (SELECT *, line_no > 1 AND well_formed AS counts FROM {csv_cells})
GROUP BY file_name, column_no, column_name
