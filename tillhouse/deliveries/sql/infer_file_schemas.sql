WITH
$delivered_cells
SELECT file_id, column_name, column_no::INT AS column_no,
       CASE WHEN count(raw_text) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(raw_text, ' *[+-]?\d{1,18} *')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(
                     raw_text, ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]) *'))
                 THEN 'double'
            WHEN bool_and(lower(trim(raw_text, ' ')) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(raw_text) AS filled_count,
       count(row_no) - count(raw_text) AS null_count
FROM file_columns LEFT JOIN cells USING (file_id, column_name)
GROUP BY file_id, column_name, column_no
