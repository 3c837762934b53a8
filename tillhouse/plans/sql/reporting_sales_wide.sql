WITH
$first_rows
SELECT order_id, order_date, o.status, total_amount, product_name, category, sub_category, brand,
       quantity, line_total, first_name, last_name, city, state, segment,
       payment_method, payment_amount
FROM src_orders o
JOIN src_order_lines USING (order_id)
JOIN first_products USING (product_id)
JOIN first_customers USING (customer_id)
LEFT JOIN src_payments USING (order_id)
