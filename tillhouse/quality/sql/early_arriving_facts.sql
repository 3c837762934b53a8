WITH facts AS (
    SELECT 'order_lines' AS table_name, order_id, arrived_at, line_total AS amount
    FROM src_order_lines
    UNION ALL
    SELECT 'payments', order_id, arrived_at, payment_amount FROM src_payments
),
known AS (SELECT order_id, min(arrived_at) AS known_from FROM src_orders GROUP BY ALL)
SELECT table_name, (known_from::DATE - arrived_at::DATE)::INT AS days_early,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM facts JOIN known USING (order_id)
WHERE days_early > 0
GROUP BY ALL
