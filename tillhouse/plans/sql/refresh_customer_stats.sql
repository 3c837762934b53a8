WITH
$first_rows,
$edited_customers
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_spend,
       count(order_id) AS orders_count, first_name, last_name, email,
       CASE WHEN min(arrived_at) > TIMESTAMP '2024-10-01'
                 OR customer_id NOT IN (SELECT customer_id FROM first_customers) THEN 'inserted'
            WHEN max(arrived_at) > TIMESTAMP '2024-10-01'
                 OR customer_id IN (SELECT customer_id FROM customer_updates) THEN 'refreshed'
            ELSE 'kept' END AS change_type
FROM src_orders JOIN edited_customers USING (customer_id)
GROUP BY customer_id, first_name, last_name, email
