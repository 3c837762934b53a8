WITH lateness AS (
    SELECT greatest(arrived_at::DATE - order_date::DATE, 0)::INT AS lookback_days,
           count(*) AS row_count, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount
    FROM src_orders WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       coalesce(sum(row_count) OVER later, 0)::BIGINT AS missed_rows,
       coalesce(sum(amount) OVER later, 0)::DECIMAL(28, 2) AS missed_amount,
       sum(row_count) OVER (ORDER BY lookback_days) / sum(row_count) OVER () AS caught_share
FROM lateness
WINDOW later AS (ORDER BY lookback_days ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
