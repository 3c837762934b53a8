WITH days AS (
    SELECT order_date::DATE AS order_date,
           coalesce(sum(total_amount) FILTER (NOT is_late AND order_date IS NOT NULL), 0)
               ::DECIMAL(28, 2) AS gold_sales,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS curated_sales,
           bool_and(is_late) AS all_late,
           count(order_id) FILTER (is_late) AS late_orders
    FROM (SELECT *, arrived_at > TIMESTAMP '2024-12-01' AS is_late FROM src_orders)
    GROUP BY 1
)
SELECT order_date, gold_sales, curated_sales,
       (curated_sales - gold_sales)::DECIMAL(28, 2) AS difference,
       CASE WHEN order_date IS NULL THEN 'undated'
            WHEN all_late THEN 'not_in_gold'
            WHEN late_orders > 0 OR difference <> 0 THEN 'stale' END AS problem
FROM days
WHERE problem IS NOT NULL
