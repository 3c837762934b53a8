SELECT customer_id,
       (max(max(order_date)::DATE) OVER () - max(order_date)::DATE)::INT AS days_idle,
       count(*) AS order_rows, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_spend
FROM src_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id
