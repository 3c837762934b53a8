WITH
$first_rows,
edits AS (
    SELECT * FROM product_updates WHERE modified_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, modified_at ORDER BY row_no DESC) = 1
),
prices AS (
    SELECT *, lead(modified_at) OVER (PARTITION BY product_id ORDER BY modified_at NULLS FIRST)
                  AS replaced_at
    FROM (SELECT product_id, modified_at, unit_price FROM edits
          UNION ALL
          SELECT product_id, NULL, unit_price FROM first_products)
)
SELECT product_id, count(*) AS line_count, sum(line_total)::DECIMAL(28, 2) AS revenue,
       sum(quantity * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS list_value,
       (list_value - revenue)::DECIMAL(28, 2) AS price_gap
FROM src_order_lines JOIN first_orders USING (order_id) JOIN prices USING (product_id)
WHERE quantity IS NOT NULL AND line_total IS NOT NULL
  AND order_date IS NOT NULL AND unit_price IS NOT NULL
  AND (modified_at IS NULL OR modified_at <= order_date)
  AND (replaced_at IS NULL OR order_date < replaced_at)
GROUP BY product_id
