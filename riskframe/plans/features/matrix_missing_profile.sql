-- Features with missing values, worst first.
SELECT feature, count(*) - count(value) AS missing_values,
       round_even(1000 * missing_values / count(*), 0) / 10 AS missing_percent,
       (row_number() OVER (ORDER BY count(value), feature))::INT AS missing_rank
FROM {matrix_cells} GROUP BY feature HAVING missing_values > 0
