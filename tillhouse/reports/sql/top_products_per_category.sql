WITH
$first_rows,
sold AS (
    SELECT category, product_id, product_name,
           coalesce(sum(line_total), 0)::DECIMAL(28, 2) AS revenue
    FROM src_order_lines JOIN first_products USING (product_id)
    GROUP BY ALL
)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INT
           AS revenue_rank,
       product_id, product_name, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS category_share
FROM sold
QUALIFY revenue_rank <= 10
