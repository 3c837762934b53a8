WITH runs (run_no, upto) AS (
    VALUES (1, TIMESTAMP '2024-07-01'), (2, TIMESTAMP '2024-10-01'), (3, TIMESTAMP '9999-12-31')
),
dim_customers AS (
    SELECT run_no, customer_id FROM runs, src_customers
    UNION
    SELECT run_no, customer_id FROM runs JOIN customer_updates ON arrived_at <= upto
),
dim_products AS (
    SELECT run_no, product_id FROM runs, src_products
    UNION
    SELECT run_no, product_id FROM runs JOIN product_updates ON arrived_at <= upto
),
taken_orders AS (
    SELECT *, (SELECT min(run_no) FROM runs WHERE arrived_at <= upto) AS taken_in
    FROM src_orders WHERE order_id IS NOT NULL
),
fact_orders AS (
    SELECT * FROM runs JOIN taken_orders ON taken_in <= run_no
    QUALIFY row_number() OVER (PARTITION BY run_no, order_id ORDER BY taken_in, row_no) = 1
),
fact_order_lines AS (SELECT * FROM runs JOIN src_order_lines ON arrived_at <= upto),
fact_payments AS (SELECT * FROM runs JOIN src_payments ON arrived_at <= upto),
totals (run_no, table_name, row_count, amount) AS (
    SELECT run_no, 'dim_customers', count(customer_id), NULL FROM dim_customers GROUP BY 1
    UNION ALL
    SELECT run_no, 'dim_products', count(product_id), NULL FROM dim_products GROUP BY 1
    UNION ALL
    SELECT run_no, 'fact_orders', count(*), sum(total_amount) FROM fact_orders GROUP BY 1
    UNION ALL
    SELECT run_no, 'fact_order_lines', count(*), sum(line_total) FROM fact_order_lines GROUP BY 1
    UNION ALL
    SELECT run_no, 'fact_payments', count(*), sum(payment_amount) FROM fact_payments GROUP BY 1
    UNION ALL
    SELECT run_no, 'sales_summary_daily', count(DISTINCT order_date::DATE), sum(total_amount)
    FROM fact_orders WHERE order_date IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT run_no, 'reporting_sales_wide', count(*), sum(line_total)
    FROM fact_orders
    JOIN fact_order_lines USING (run_no, order_id)
    JOIN dim_products USING (run_no, product_id)
    JOIN dim_customers USING (run_no, customer_id)
    LEFT JOIN fact_payments USING (run_no, order_id)
    GROUP BY 1
    UNION ALL
    SELECT run_no, 'reporting_customer_stats', count(DISTINCT customer_id), sum(total_amount)
    FROM fact_orders JOIN dim_customers USING (run_no, customer_id) GROUP BY 1
),
expected AS (
    SELECT run_no,
           unnest(['dim_customers', 'dim_products', 'fact_orders', 'fact_order_lines',
                   'fact_payments', 'sales_summary_daily', 'reporting_sales_wide',
                   'reporting_customer_stats']) AS table_name
    FROM runs
)
SELECT run_no, table_name, coalesce(row_count, 0) AS row_count,
       (CASE WHEN table_name NOT LIKE 'dim%' THEN coalesce(amount, 0) END)::DECIMAL(28, 2) AS amount
FROM expected LEFT JOIN totals USING (run_no, table_name)
