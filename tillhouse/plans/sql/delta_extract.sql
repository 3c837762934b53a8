WITH last_write AS (
    SELECT * FROM watermark_writes WHERE process_name = 'Load_Facts' ORDER BY write_no DESC LIMIT 1
),
watermark AS (
    SELECT coalesce(max(last_processed_timestamp), TIMESTAMP '1900-01-01') AS watermark_used
    FROM last_write
),
facts AS (
    SELECT 'orders' AS table_name, order_id, total_amount AS amount, arrived_at FROM src_orders
    UNION ALL
    SELECT 'order_lines', order_id, line_total, arrived_at FROM src_order_lines
    UNION ALL
    SELECT 'payments', order_id, payment_amount, arrived_at FROM src_payments
)
SELECT * FROM facts JOIN watermark ON arrived_at > watermark_used
