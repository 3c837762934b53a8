WITH keyed (table_name, key_value, row_no, content) AS (
    SELECT 'customers', customer_id, row_no,
           [first_name, last_name, email, phone, city, state, segment]
    FROM src_customers
    UNION ALL
    SELECT 'products', product_id, row_no,
           [product_name, category, sub_category, brand, unit_price::VARCHAR, status]
    FROM src_products
    UNION ALL
    SELECT 'orders', order_id, row_no,
           [customer_id, order_date::VARCHAR, status, total_amount::VARCHAR]
    FROM src_orders
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS version_count,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
