-- Every record's verdict, and the typed values of the sound ones.
WITH cells AS (
    SELECT *, lower(column_name) AS name FROM {csv_cells} WHERE line_no > 1
), verdicts AS (
    SELECT file_name, line_no,
           CASE WHEN NOT bool_and(well_formed) THEN 'malformed'
                WHEN bool_or(text IS NOT NULL AND CASE
                         WHEN name = 'sk_id_curr' THEN whole IS NULL
                         WHEN name = 'target' THEN try_cast(whole AS INT) IS NULL
                         WHEN name IN ('days_birth', 'days_employed', 'amt_income_total', 'amt_credit',
                                       'amt_annuity', 'cnt_fam_members') THEN number IS NULL END) THEN 'bad_number'
                WHEN count(whole) FILTER (name = 'sk_id_curr') = 0 THEN 'no_id'
                ELSE 'ok'
           END AS verdict
    FROM cells GROUP BY file_name, line_no
), typed AS (
    SELECT file_name, line_no, 'ok' AS verdict,
           max(whole) FILTER (name = 'sk_id_curr') AS sk_id_curr,
           max(try_cast(whole AS INT)) FILTER (name = 'target') AS target,
           max(text) FILTER (name = 'flag_own_car') AS flag_own_car,
           max(text) FILTER (name = 'occupation') AS occupation,
           max(number) FILTER (name = 'days_birth') AS days_birth,
           max(number) FILTER (name = 'days_employed') AS days_employed,
           max(number) FILTER (name = 'amt_income_total') AS amt_income_total,
           max(number) FILTER (name = 'amt_credit') AS amt_credit,
           max(number) FILTER (name = 'amt_annuity') AS amt_annuity,
           max(number) FILTER (name = 'cnt_fam_members') AS cnt_fam_members
    FROM cells GROUP BY file_name, line_no
)
SELECT * FROM verdicts LEFT JOIN typed USING (file_name, line_no, verdict)
