WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM src_order_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM baskets)
SELECT a.product_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT
           AS pair_rank,
       b.product_id AS other_product_id, count(*) AS orders_together,
       count(*) / a.support AS confidence,
       count(*) / a.support * (SELECT count(DISTINCT order_id) FROM baskets) / b.support AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count(*) >= 3
QUALIFY pair_rank <= 5
