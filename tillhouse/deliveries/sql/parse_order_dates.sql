WITH
$delivered_cells,
dates AS (
    SELECT r.row_no, r.file_id, raw_text, time_value AS order_date, time_value::DATE AS order_day,
           CASE WHEN raw_text IS NULL THEN 'missing'
                WHEN time_value IS NULL THEN 'unreadable'
                ELSE 'ok' END AS outcome
    FROM records r LEFT JOIN read_cells c ON r.row_no = c.row_no AND column_name = 'order_date'
    WHERE r.file_name = 'orders.csv'
)
SELECT *, bool_and(outcome <> 'unreadable') OVER (PARTITION BY file_id) AS file_passes FROM dates
