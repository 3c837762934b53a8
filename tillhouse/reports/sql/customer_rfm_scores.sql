WITH buyers AS (
    SELECT customer_id, max(order_date) AS last_order, count(order_id) AS orders_count,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_spend
    FROM src_orders SEMI JOIN src_customers USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
scored AS (
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INT
               AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER ())::INT
               AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INT
               AS spend_score
    FROM buyers
)
SELECT *, least(recency_score, frequency_score, spend_score) >= 4 AS is_vip FROM scored
