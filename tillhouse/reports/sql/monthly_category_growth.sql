WITH
$first_rows,
months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS sales_month,
           coalesce(sum(line_total), 0)::DECIMAL(28, 2) AS revenue
    FROM src_order_lines JOIN first_orders USING (order_id) JOIN first_products USING (product_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, m.revenue AS previous_month, y.revenue AS previous_year,
       (t.revenue - m.revenue)::DOUBLE / nullif(m.revenue, 0) AS month_growth,
       (t.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0) AS year_growth
FROM months t
LEFT JOIN months m
  ON m.category IS NOT DISTINCT FROM t.category AND m.sales_month = t.sales_month - INTERVAL 1 MONTH
LEFT JOIN months y
  ON y.category IS NOT DISTINCT FROM t.category AND y.sales_month = t.sales_month - INTERVAL 1 YEAR
