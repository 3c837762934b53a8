WITH
$first_rows
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_spend,
       count(order_id) AS orders_count, first_name, last_name, email
FROM src_orders JOIN first_customers USING (customer_id)
GROUP BY ALL
