-- The first row of each customer, product and order id.
first_customers AS (
    SELECT * FROM src_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1
),
first_products AS (
    SELECT * FROM src_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no) = 1
),
first_orders AS (
    SELECT * FROM src_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1
)
