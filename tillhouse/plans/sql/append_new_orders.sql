WITH stored AS (SELECT * FROM src_orders WHERE arrived_at <= TIMESTAMP '2024-07-01'),
added AS (
    SELECT * FROM src_orders ANTI JOIN stored USING (order_id)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1
)
SELECT * EXCLUDE (arrived_at), false AS added FROM stored
UNION ALL
SELECT * EXCLUDE (arrived_at), true FROM added
