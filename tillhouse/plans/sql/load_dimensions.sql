WITH members AS (
    (SELECT 'dim_customers' AS table_name, customer_id AS member_id, *,
            'Load_Dimensions' AS process_name
     FROM src_customers
     QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1)
    UNION ALL BY NAME
    (SELECT 'dim_products' AS table_name, product_id AS member_id, *
     FROM src_products
     QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no) = 1)
)
SELECT table_name, member_id, row_no, first_name, last_name, email, phone, city, state, segment,
       product_name, category, sub_category, brand, unit_price, status, process_name
FROM members
