WITH
stages (stage) AS (VALUES ('before'), ('after')),
batches (stage, batch, since, upto) AS (
    SELECT * FROM stages, (
        VALUES (1, TIMESTAMP '0001-01-01', TIMESTAMP '2024-07-01'),
               (2, TIMESTAMP '2024-07-01', TIMESTAMP '2024-10-01'),
               (3, TIMESTAMP '2024-10-01', TIMESTAMP '9999-12-31')
    ) AS loaded (batch, since, upto)
    WHERE stage = 'before' OR batch <> 2
),
dim_customers AS (
    SELECT DISTINCT stage, customer_id
    FROM (SELECT stage, customer_id FROM stages, src_customers
          UNION ALL
          SELECT stage, customer_id
          FROM batches JOIN customer_updates ON arrived_at > since AND arrived_at <= upto)
    WHERE customer_id IS NOT NULL
),
dim_products AS (
    SELECT stage, product_id, unit_price
    FROM (SELECT *, 0 AS is_edit, -row_no AS place FROM stages, src_products
          UNION ALL BY NAME
          SELECT *, 1 AS is_edit, row_no AS place
          FROM batches JOIN product_updates ON arrived_at > since AND arrived_at <= upto)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stage, product_id ORDER BY is_edit DESC, modified_at DESC NULLS LAST, place DESC
    ) = 1
),
fact_orders AS (
    FROM batches JOIN src_orders ON arrived_at > since AND arrived_at <= upto
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stage, order_id ORDER BY batch, row_no) = 1
),
fact_order_lines AS (FROM batches JOIN src_order_lines ON arrived_at > since AND arrived_at <= upto),
fact_payments AS (FROM batches JOIN src_payments ON arrived_at > since AND arrived_at <= upto),
$staged_gold,
stored (stage, table_name, amount) AS (
    FROM fact_and_gold_rows
    UNION ALL SELECT stage, 'dim_customers', NULL FROM dim_customers
    UNION ALL SELECT stage, 'dim_products', unit_price FROM dim_products
),
expected AS (
    FROM stages, (FROM fact_and_gold_tables UNION ALL VALUES ('dim_customers'), ('dim_products'))
)
SELECT stage, table_name, count(stored.stage) AS row_count,
       if(table_name = 'dim_customers', NULL, coalesce(sum(amount), 0))::DECIMAL(28, 2) AS amount
FROM expected LEFT JOIN stored USING (stage, table_name)
GROUP BY 1, 2
