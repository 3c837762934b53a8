WITH
$first_rows,
ranges AS (
    SELECT category, sub_category, coalesce(sum(line_total), 0)::DECIMAL(28, 2) AS total_revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units, count(*) AS line_count
    FROM src_order_lines JOIN first_products USING (product_id)
    GROUP BY ALL
)
SELECT *, (rank() OVER (ORDER BY total_revenue DESC))::INT AS revenue_rank FROM ranges
