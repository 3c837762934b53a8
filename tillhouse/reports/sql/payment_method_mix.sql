WITH methods AS (
    SELECT date_trunc('month', arrived_at)::DATE AS payment_month,
           coalesce(nullif(lower(trim(payment_method, ' ')), ''), 'unknown') AS payment_method,
           count(*) AS payment_count,
           sum(if(payment_amount > 0, payment_amount, 0))::DECIMAL(28, 2) AS received,
           sum(if(payment_amount < 0, -payment_amount, 0))::DECIMAL(28, 2) AS refunded
    FROM src_payments
    GROUP BY 1, 2
)
SELECT *, received::DOUBLE / nullif(sum(received) OVER (PARTITION BY payment_month), 0)
              AS received_share
FROM methods
