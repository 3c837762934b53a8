WITH
$first_rows,
shares AS (
    SELECT order_id, category,
           line_total::DOUBLE / sum(line_total) OVER (PARTITION BY order_id) AS part
    FROM src_order_lines LEFT JOIN first_products USING (product_id)
    WHERE line_total > 0
)
SELECT category, payment_method, sum(payment_amount * part) AS allocated_amount,
       count(DISTINCT order_id) AS order_count
FROM src_payments JOIN shares USING (order_id)
WHERE payment_amount > 0
GROUP BY ALL
