WITH bodies AS (
    SELECT file_id, list(line_text ORDER BY line_text) AS body FROM landing_lines GROUP BY ALL
),
files AS (
    SELECT file_id, file_name, coalesce(len(body), 0) AS line_count,
           first_value(file_id) OVER (PARTITION BY header_line, body ORDER BY arrived_at, file_id)
               AS original_file_id
    FROM landing_files LEFT JOIN bodies USING (file_id)
)
SELECT *, file_id <> original_file_id AS is_repeat FROM files
