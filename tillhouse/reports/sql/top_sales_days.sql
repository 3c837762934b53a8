WITH days AS (
    SELECT order_date::DATE AS date, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_sales,
           count(order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers
    FROM src_orders WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY total_sales DESC, date))::INT AS sales_rank, *
FROM days
QUALIFY sales_rank <= 5
