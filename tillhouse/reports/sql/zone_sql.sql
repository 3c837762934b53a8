WITH
$first_rows
SELECT state, segment, count(*) AS order_rows,
       count(*) FILTER (total_amount >= 100) AS large_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_sales
FROM src_orders JOIN first_customers USING (customer_id)
GROUP BY ALL
