WITH
$delivered_cells
SELECT row_no, file_id, file_name,
       1 + row_number() OVER (PARTITION BY file_id ORDER BY row_no) AS line_no, reason, line_text
FROM checked_lines
QUALIFY reason IS NOT NULL
