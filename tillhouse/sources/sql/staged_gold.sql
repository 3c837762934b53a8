-- The rows of the three gold tables at each stage. Needs the five curated tables with a stage.
gold_rows (stage, table_name, moment, amount) AS (
    SELECT stage, 'sales_summary_daily', order_date::DATE, sum(total_amount)
    FROM fact_orders WHERE order_date IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT stage, 'reporting_sales_wide', order_date, line_total
    FROM fact_orders
    JOIN fact_order_lines USING (stage, order_id)
    JOIN dim_products USING (stage, product_id)
    JOIN dim_customers USING (stage, customer_id)
    LEFT JOIN fact_payments USING (stage, order_id)
    UNION ALL
    SELECT stage, 'reporting_customer_stats', max(order_date), sum(total_amount)
    FROM fact_orders JOIN dim_customers USING (stage, customer_id) GROUP BY stage, customer_id
),
fact_and_gold_rows (stage, table_name, amount) AS (
    SELECT stage, table_name, amount FROM gold_rows
    UNION ALL SELECT stage, 'fact_orders', total_amount FROM fact_orders
    UNION ALL SELECT stage, 'fact_order_lines', line_total FROM fact_order_lines
    UNION ALL SELECT stage, 'fact_payments', payment_amount FROM fact_payments
),
fact_and_gold_tables (table_name) AS (
    VALUES ('fact_orders'), ('fact_order_lines'), ('fact_payments'),
           ('sales_summary_daily'), ('reporting_sales_wide'), ('reporting_customer_stats')
)
