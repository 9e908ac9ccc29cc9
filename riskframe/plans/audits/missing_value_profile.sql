-- Each table's columns with missing cells, worst first.
SELECT table_name, column_name, count(*) - count(text) - count(number) AS missing_values,
       round_even(1000 * missing_values / count(*), 0) / 10 AS missing_percent,
       (row_number() OVER (PARTITION BY table_name ORDER BY missing_values DESC, column_name))::INT AS missing_rank
FROM {loan_cells} GROUP BY table_name, column_name HAVING missing_values > 0
