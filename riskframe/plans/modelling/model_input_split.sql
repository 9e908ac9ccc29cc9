-- Raw vectors, and whether each row is for fitting or scoring.
SELECT source_file, sk_id_curr, if(target IS NULL, 'score', 'fit') AS row_use, target AS label,
       list(value ORDER BY column_no) AS features
FROM {raw_application_values} GROUP BY ALL
