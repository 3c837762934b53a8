WITH days AS (
    SELECT order_date::DATE AS date, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_sales
    FROM src_orders WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(total_sales)::DOUBLE / 7 FROM days e WHERE e.date BETWEEN d.date - 6 AND d.date)
           AS average_7d,
       (SELECT sum(total_sales)::DECIMAL(28, 2) FROM days e
        WHERE e.date <= d.date AND year(e.date) = year(d.date)) AS year_to_date
FROM days d
ORDER BY date
