-- One row per non-empty line (the header too) and header cell, with the cell's text unless it is missing.
WITH split AS (
    SELECT file_name, line_no,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') AS quoting_is_sound,
           [if(starts_with(cell, '"'), replace(cell[2:-3], '""', '"'), cell[:-2])
            FOR cell IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,]*),')] AS cells
    FROM application_csv_lines WHERE line_text <> ''
), places AS (
    SELECT file_name, unnest(cells) AS column_name, generate_subscripts(cells, 1)::INT AS column_no,
           len(cells) AS width
    FROM split WHERE line_no = 1
)
SELECT file_name, line_no, column_no, column_name, quoting_is_sound AND len(cells) <= width AS well_formed,
       CASE WHEN cells[column_no] NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', '#N/A')
            THEN cells[column_no] END AS text,
       CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(text AS DOUBLE) END AS number
FROM split JOIN places USING (file_name)
