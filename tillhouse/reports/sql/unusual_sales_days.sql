WITH calendar AS (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))
               ::DATE AS date
    FROM src_orders
),
days AS (
    SELECT date, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_sales
    FROM calendar LEFT JOIN src_orders ON order_date::DATE = date
    GROUP BY ALL
),
compared AS (
    SELECT *,
           (SELECT if(count(*) = 7, list_sort(list(total_sales))[4], NULL) FROM days e
            WHERE d.date - e.date IN (7, 14, 21, 28, 35, 42, 49)) AS usual_sales
    FROM days d
)
SELECT *, CASE WHEN usual_sales IS NULL THEN 'no_baseline'
               WHEN total_sales > usual_sales * 2 THEN 'spike'
               WHEN total_sales * 2 < usual_sales THEN 'drop'
               ELSE 'normal' END AS verdict
FROM compared
