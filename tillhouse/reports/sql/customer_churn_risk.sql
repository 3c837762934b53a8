WITH
$first_rows,
order_days AS (
    SELECT *, order_day - lag(order_day) OVER (PARTITION BY customer_id ORDER BY order_day) AS gap
    FROM (SELECT DISTINCT customer_id, order_date::DATE AS order_day FROM src_orders
          WHERE order_date IS NOT NULL)
),
rhythms AS (
    SELECT customer_id, count(order_day) AS order_days, max(order_day) AS last_order_day,
           ((SELECT max(order_day) FROM order_days) - max(order_day))::INT AS days_idle,
           median(gap::DOUBLE) AS median_gap_days
    FROM first_customers LEFT JOIN order_days USING (customer_id)
    GROUP BY customer_id
)
SELECT *, CASE WHEN order_days = 0 THEN 'never_ordered'
               WHEN days_idle > 180 THEN 'high'
               WHEN days_idle > 90 THEN 'medium'
               ELSE 'low' END AS churn_risk
FROM rhythms
