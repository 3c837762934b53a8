WITH
$first_rows,
tables AS (
    SELECT 'sales_summary_daily' AS table_name, count(DISTINCT order_date::DATE) AS row_count,
           sum(total_amount) AS amount, min(order_date) AS earliest, max(order_date) AS latest
    FROM src_orders WHERE order_date IS NOT NULL
    UNION ALL
    SELECT 'reporting_sales_wide', count(*), sum(line_total), min(order_date), max(order_date)
    FROM src_orders
    JOIN src_order_lines USING (order_id)
    JOIN first_products USING (product_id)
    JOIN first_customers USING (customer_id)
    LEFT JOIN src_payments USING (order_id)
    UNION ALL
    SELECT 'reporting_customer_stats', count(DISTINCT customer_id), sum(total_amount),
           min(order_date), max(order_date)
    FROM src_orders JOIN first_customers USING (customer_id)
)
SELECT table_name, row_count, coalesce(amount, 0)::DECIMAL(28, 2) AS amount,
       earliest::DATE AS first_day, latest::DATE AS last_day,
       (sum(row_count) OVER ())::BIGINT AS rows_processed
FROM tables
