WITH
$first_rows,
balances AS (
    SELECT status, (SELECT max(order_date)::DATE FROM first_orders) - order_date::DATE AS age,
           count(p.arrived_at) AS payments,
           total_amount - coalesce(sum(payment_amount), 0) AS balance
    FROM first_orders LEFT JOIN src_payments p USING (order_id)
    GROUP BY order_id, status, order_date, total_amount
)
SELECT status,
       CASE WHEN age IS NULL THEN 'undated'
            WHEN age <= 30 THEN 'up_to_30_days'
            WHEN age <= 60 THEN 'up_to_60_days'
            WHEN age <= 90 THEN 'up_to_90_days'
            ELSE 'over_90_days' END AS age_band,
       count(*) AS order_count, count(*) FILTER (payments = 0) AS unpaid_count,
       sum(balance)::DECIMAL(28, 2) AS amount_owed
FROM balances
WHERE balance > 0
GROUP BY ALL
