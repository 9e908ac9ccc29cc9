-- The first 1,000 records of every file.
SELECT file_name, line_no, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no, line_text
FROM application_csv_lines WHERE line_no > 1 AND line_text <> '' QUALIFY record_no <= 1000
