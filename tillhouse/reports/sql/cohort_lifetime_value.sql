WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
                  AS cohort_month
    FROM src_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1),
months AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_no,
           count(DISTINCT customer_id) AS active_customers,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM dated GROUP BY ALL
)
SELECT cohort_month, month_no, cohort_size, active_customers,
       active_customers / cohort_size AS retention, revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_no))::DOUBLE / cohort_size
           AS value_per_customer
FROM months JOIN cohorts USING (cohort_month)
