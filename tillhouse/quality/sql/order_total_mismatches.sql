WITH
$first_rows,
totals AS (
    SELECT order_id, total_amount, coalesce(sum(line_total), 0)::DECIMAL(28, 2) AS lines_total,
           count(l.arrived_at) AS line_count
    FROM first_orders LEFT JOIN src_order_lines l USING (order_id)
    GROUP BY ALL
)
SELECT *, (total_amount - lines_total)::DECIMAL(28, 2) AS difference,
       CASE WHEN line_count = 0 THEN 'no_lines'
            WHEN total_amount IS NULL THEN 'no_total'
            WHEN total_amount <> lines_total THEN 'mismatch' END AS problem
FROM totals
WHERE problem IS NOT NULL
