SELECT order_date::DATE AS order_date,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_sales,
       count(order_id) AS total_orders,
       bool_or(arrived_at > TIMESTAMP '2024-12-01') AS refreshed
FROM src_orders
WHERE order_date IS NOT NULL
GROUP BY ALL
