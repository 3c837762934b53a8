WITH
$first_rows,
last_arrivals AS (
    SELECT order_id, max(arrived_at) AS last_arrival
    FROM (SELECT order_id, arrived_at FROM src_orders
          UNION ALL SELECT order_id, arrived_at FROM src_order_lines
          UNION ALL SELECT order_id, arrived_at FROM src_payments)
    GROUP BY ALL
)
SELECT order_id, order_date, o.status, total_amount, product_name, category, sub_category, brand,
       quantity, line_total, first_name, last_name, city, state, segment,
       payment_method, payment_amount, last_arrival > TIMESTAMP '2024-12-01' AS refreshed
FROM src_orders o
JOIN last_arrivals USING (order_id)
JOIN src_order_lines USING (order_id)
JOIN first_products USING (product_id)
JOIN first_customers USING (customer_id)
LEFT JOIN src_payments USING (order_id)
