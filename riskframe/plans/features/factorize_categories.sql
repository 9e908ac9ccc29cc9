-- Codes by first appearance. A value's code is the rank of its first row among all first rows.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY source_file DESC, sk_id_curr) AS row_no FROM {stacked_applications}
), cells AS (
    SELECT source_file, sk_id_curr, column_name, category,
           CASE WHEN category IS NOT NULL THEN min(row_no) OVER (PARTITION BY column_name, category) END AS first_row
    FROM numbered
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (flag_own_car, flag_own_realty, occupation, employer_sector))
), coded AS (
    SELECT *, if(category IS NULL, -1,
                 dense_rank() OVER (PARTITION BY column_name ORDER BY first_row NULLS LAST) - 1)::INT AS code
    FROM cells
)
SELECT source_file, sk_id_curr,
       max(code) FILTER (column_name = 'flag_own_car') AS flag_own_car,
       max(code) FILTER (column_name = 'flag_own_realty') AS flag_own_realty,
       max(code) FILTER (column_name = 'occupation') AS occupation,
       max(code) FILTER (column_name = 'employer_sector') AS employer_sector
FROM coded GROUP BY source_file, sk_id_curr
