WITH aged AS (
    SELECT *, (DATE '2024-07-01' - order_date::DATE)::INT AS age
    FROM src_orders WHERE customer_id IS NOT NULL
),
histories AS (
    SELECT customer_id, min(age) AS days_idle, max(age) AS days_known, count(*) AS order_rows,
           count(*) FILTER (age <= 180) AS recent_rows,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_spend,
           coalesce(sum(total_amount) FILTER (age <= 180), 0)::DECIMAL(28, 2) AS recent_spend
    FROM aged WHERE age > 0 GROUP BY ALL
),
outcomes AS (
    SELECT customer_id, count(*) AS orders, sum(total_amount) AS spend
    FROM aged WHERE age BETWEEN -179 AND 0 GROUP BY ALL
)
SELECT histories.*, orders IS NULL AS churned, coalesce(spend, 0)::DECIMAL(28, 2) AS actual_spend
FROM histories LEFT JOIN outcomes USING (customer_id)
