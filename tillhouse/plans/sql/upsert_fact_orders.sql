WITH versions AS (
    SELECT *, (customer_id, order_date, status, total_amount) AS content
    FROM src_orders WHERE order_id IS NOT NULL
),
stored AS (
    SELECT * FROM versions WHERE arrived_at <= TIMESTAMP '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, row_no DESC) = 1
),
winners AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, row_no DESC) = 1
)
SELECT order_id, w.customer_id, w.order_date, w.status, w.total_amount,
       CASE WHEN s.row_no IS NULL THEN 'inserted'
            WHEN w.content IS DISTINCT FROM s.content THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM winners w LEFT JOIN stored s USING (order_id)
