WITH versions (table_name, member_id, member_name, is_edit, modified_at, place) AS (
    SELECT 'dim_customers', customer_id, last_name, 0, NULL::TIMESTAMP, -row_no FROM src_customers
    UNION ALL SELECT 'dim_products', product_id, product_name, 0, NULL, -row_no FROM src_products
    UNION ALL
    SELECT 'dim_customers', customer_id, last_name, 1, modified_at, row_no FROM customer_updates
    UNION ALL
    SELECT 'dim_products', product_id, product_name, 1, modified_at, row_no FROM product_updates
),
members AS (
    SELECT *, min(is_edit) OVER (PARTITION BY table_name, member_id) AS only_edited
    FROM versions
    WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, member_id
        ORDER BY is_edit DESC, modified_at DESC NULLS LAST, place DESC
    ) = 1
),
uses (table_name, member_id, fact_rows, amount) AS (
    SELECT 'dim_customers', customer_id, count(*), sum(total_amount)
    FROM src_orders WHERE customer_id IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'dim_products', product_id, count(*), sum(line_total)
    FROM src_order_lines WHERE product_id IS NOT NULL GROUP BY 2
)
SELECT table_name, member_id,
       CASE WHEN only_edited IS NULL THEN 'placeholder'
            WHEN only_edited = 1 AND fact_rows > 0 THEN 'resolved'
            ELSE 'regular' END AS member_state,
       member_name, coalesce(fact_rows, 0) AS fact_rows,
       coalesce(amount, 0)::DECIMAL(28, 2) AS amount
FROM members FULL JOIN uses USING (table_name, member_id)
