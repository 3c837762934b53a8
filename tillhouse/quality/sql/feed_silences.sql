WITH arrivals AS (
    SELECT 'orders' AS table_name, arrived_at FROM src_orders
    UNION ALL SELECT 'order_lines', arrived_at FROM src_order_lines
    UNION ALL SELECT 'payments', arrived_at FROM src_payments
)
SELECT table_name,
       lag(arrived_at) OVER (PARTITION BY table_name ORDER BY arrived_at) AS silent_from,
       arrived_at AS resumed_at,
       (epoch_us(resumed_at) - epoch_us(silent_from)) / 3600e6 AS silent_hours
FROM arrivals
QUALIFY silent_hours > 24
