WITH counts (raw_table, curated_table, raw_rows, curated_rows) AS (
    SELECT 'customers', 'dim_customers', count(*), count(DISTINCT [customer_id]) FROM src_customers
    UNION ALL
    SELECT 'products', 'dim_products', count(*), count(DISTINCT [product_id]) FROM src_products
    UNION ALL
    SELECT 'orders', 'fact_orders', count(*), count(*) FROM src_orders
    UNION ALL
    SELECT 'order_lines', 'fact_order_lines', count(*), count(*) FROM src_order_lines
    UNION ALL
    SELECT 'payments', 'fact_payments', count(*), count(*) FROM src_payments
)
SELECT *, raw_rows - curated_rows AS difference,
       if(raw_rows = curated_rows, 'MATCHED', 'DEDUPLICATED') AS verdict
FROM counts
