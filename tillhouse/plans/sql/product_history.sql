WITH
$first_rows,
edits AS (
    SELECT * FROM product_updates WHERE product_id IS NOT NULL AND modified_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, modified_at ORDER BY row_no DESC) = 1
),
states AS (
    SELECT *, [product_name, category, sub_category, brand, unit_price::VARCHAR, status] AS content
    FROM (SELECT * FROM first_products UNION ALL BY NAME SELECT * FROM edits)
),
changes AS (
    SELECT * FROM states
    QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY product_id ORDER BY modified_at NULLS FIRST)
)
SELECT product_id, (row_number() OVER in_time)::INT AS version_no,
       product_name, category, sub_category, brand, unit_price, status,
       modified_at AS valid_from, lead(modified_at) OVER in_time AS valid_to,
       lead(modified_at) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY modified_at NULLS FIRST)
