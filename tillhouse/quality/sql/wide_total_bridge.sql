WITH
$first_rows,
lines AS MATERIALIZED (SELECT *, row_number() OVER () AS line_no FROM src_order_lines),
wide AS (
    SELECT line_no, count(*) AS copies
    FROM lines
    JOIN src_orders USING (order_id)
    JOIN first_products USING (product_id)
    JOIN first_customers USING (customer_id)
    LEFT JOIN src_payments USING (order_id)
    GROUP BY ALL
)
SELECT CASE WHEN o.row_no IS NULL THEN 'no_order'
            WHEN p.row_no IS NULL THEN 'no_product'
            WHEN copies IS NULL THEN 'no_customer'
            WHEN copies > 1 THEN 'multiplied'
            ELSE 'kept_once' END AS fate,
       count(*) AS line_count,
       coalesce(sum(line_total), 0)::DECIMAL(28, 2) AS line_amount,
       coalesce(sum(copies), 0)::BIGINT AS wide_rows,
       coalesce(sum(line_total::DECIMAL(28, 2) * copies), 0)::DECIMAL(28, 2) AS wide_amount
FROM lines
LEFT JOIN wide USING (line_no)
LEFT JOIN first_orders o USING (order_id)
LEFT JOIN first_products p USING (product_id)
GROUP BY ALL
