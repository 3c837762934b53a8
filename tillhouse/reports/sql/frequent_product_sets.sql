WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id FROM src_order_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
occurrences (order_id, items) AS (
    SELECT order_id, [product_id] FROM baskets
    UNION ALL
    (SELECT order_id, list_append(items, product_id)
     FROM occurrences JOIN baskets USING (order_id)
     WHERE product_id > items[-1]
     QUALIFY count(*) OVER (PARTITION BY items, product_id) >= 20)
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size,
       count(*) AS order_count
FROM occurrences
WHERE len(items) > 1
GROUP BY items
