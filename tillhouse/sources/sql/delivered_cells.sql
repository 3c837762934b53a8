-- Delivered files taken apart: their columns, their lines, and one cell per record and column.
texts AS (
    SELECT file_id, NULL AS row_no, header_line AS line_text FROM landing_files
    UNION ALL
    SELECT file_id, row_no, line_text FROM landing_lines
),
split_texts AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
                THEN [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                      FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM texts
),
headers AS (
    SELECT f.*,
           coalesce(t.fields, []) AS written,
           [CASE WHEN lower(trim(n, ' ')) = 'client_id' THEN 'customer_id'
                 ELSE lower(trim(n, ' ')) END
            FOR n IN coalesce(t.fields, [])] AS names
    FROM landing_files f JOIN split_texts t ON f.file_id = t.file_id AND t.row_no IS NULL
),
file_columns AS (
    SELECT DISTINCT file_id, file_name, column_name, list_position(names, column_name) AS column_no
    FROM (SELECT *, unnest(names) AS column_name FROM headers)
),
checked_lines AS (
    SELECT t.*, h.file_name, h.arrived_at,
           CASE WHEN t.line_text = '' THEN NULL
                WHEN t.line_text = h.header_line THEN 'repeated_header'
                WHEN t.fields IS NULL THEN 'bad_quoting'
                WHEN len(t.fields) > len(h.names) THEN 'too_many_fields' END AS reason
    FROM split_texts t JOIN headers h USING (file_id)
    WHERE t.row_no IS NOT NULL
),
records AS (SELECT * FROM checked_lines WHERE line_text <> '' AND reason IS NULL),
cells AS (
    SELECT r.file_id, r.file_name, r.arrived_at, r.row_no, c.column_name,
           -- The spellings of "no value".
           CASE WHEN r.fields[c.column_no] NOT IN (
                    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
                    '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                THEN r.fields[c.column_no] END AS raw_text
    FROM records r JOIN file_columns c USING (file_id)
),
read_cells AS (
    SELECT *,
           CASE WHEN regexp_full_match(raw_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(raw_text AS DECIMAL(18, 2)) END AS number_value,
           CASE WHEN trim(raw_text) NOT LIKE '0000%' AND regexp_full_match(
                    raw_text,
                    ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
                THEN try_cast(trim(raw_text) AS TIMESTAMP) END AS time_value
    FROM cells
)
