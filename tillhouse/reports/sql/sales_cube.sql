WITH
$first_rows
SELECT grouping(category, state, segment)::INT AS rollup_level, category, state, segment,
       coalesce(sum(line_total), 0)::DECIMAL(28, 2) AS revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM src_order_lines
JOIN first_orders USING (order_id)
JOIN first_products USING (product_id)
JOIN first_customers USING (customer_id)
GROUP BY CUBE (category, state, segment)
HAVING count(*) > 0
