WITH
$first_rows,
$delivered_cells,
delivered AS (
    SELECT file_id, arrived_at, row_no,
           max(raw_text) FILTER (column_name = 'product_id') AS product_id,
           max(raw_text) FILTER (column_name = 'product_name') AS product_name,
           max(raw_text) FILTER (column_name = 'category') AS category,
           max(raw_text) FILTER (column_name = 'sub_category') AS sub_category,
           max(raw_text) FILTER (column_name = 'brand') AS brand,
           max(number_value) FILTER (column_name = 'unit_price') AS unit_price,
           max(raw_text) FILTER (column_name = 'status') AS status
    FROM read_cells WHERE file_name = 'products.csv'
    GROUP BY ALL
)
SELECT product_id, product_name, category, sub_category, brand, unit_price, status, file_id
FROM (SELECT * FROM first_products UNION ALL BY NAME SELECT * FROM delivered)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY arrived_at DESC NULLS LAST, file_id DESC, row_no DESC
) = 1
