WITH
$first_rows,
paid AS (
    SELECT order_id, customer_id, total_amount, count(p.arrived_at) AS payment_count,
           coalesce(sum(payment_amount), 0)::DECIMAL(28, 2) AS paid_amount,
           (total_amount - paid_amount)::DECIMAL(28, 2) AS balance,
           first(payment_method ORDER BY payment_amount DESC, payment_method)
               FILTER (payment_method IS NOT NULL AND payment_amount IS NOT NULL) AS main_method
    FROM first_orders LEFT JOIN src_payments p USING (order_id)
    GROUP BY order_id, customer_id, total_amount
)
SELECT *, CASE WHEN total_amount IS NULL THEN 'unknown'
               WHEN payment_count = 0 THEN 'unpaid'
               WHEN balance = 0 THEN 'settled'
               WHEN balance > 0 THEN 'underpaid'
               ELSE 'overpaid' END AS payment_state
FROM paid
