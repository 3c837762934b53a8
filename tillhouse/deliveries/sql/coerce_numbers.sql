WITH
$delivered_cells
SELECT row_no, column_name, raw_text, number_value,
       CASE WHEN raw_text IS NULL THEN 'missing'
            WHEN number_value IS NULL THEN 'unreadable'
            ELSE 'ok' END AS outcome
FROM read_cells
WHERE column_name IN ('total_amount', 'line_total', 'payment_amount', 'unit_price', 'quantity')
