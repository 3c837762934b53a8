WITH
$first_rows,
stages (stage, upto) AS (VALUES (1, TIMESTAMP '2024-12-01'), (2, TIMESTAMP '9999-12-31')),
dim_customers AS (FROM stages, first_customers),
dim_products AS (FROM stages, first_products),
fact_orders AS (FROM stages JOIN src_orders ON arrived_at <= upto),
fact_order_lines AS (FROM stages JOIN src_order_lines ON arrived_at <= upto),
fact_payments AS (FROM stages JOIN src_payments ON arrived_at <= upto),
$staged_gold
SELECT stage AS edition, table_name, date_trunc('month', moment)::DATE AS month,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM gold_rows
GROUP BY 1, 2, 3
