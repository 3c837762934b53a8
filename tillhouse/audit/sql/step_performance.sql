WITH entries AS (
    SELECT *, CASE WHEN status = 'SUCCESS' AND end_time > start_time
                   THEN (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END AS duration
    FROM execution_log
),
months AS (
    SELECT process_name, date_trunc('month', start_time)::DATE AS run_month,
           count(*) AS executions, count(*) FILTER (status = 'FAILED') AS failures,
           count(duration) AS timed_count,
           list(duration ORDER BY duration) FILTER (duration IS NOT NULL) AS durations,
           sum(coalesce(rows_processed, 0)) FILTER (duration IS NOT NULL) / sum(duration) AS speed
    FROM entries GROUP BY ALL
)
SELECT process_name, run_month, executions, failures, timed_count,
       durations[(50 * timed_count + 99) // 100] AS median_seconds,
       durations[(95 * timed_count + 99) // 100] AS p95_seconds,
       speed AS rows_per_second
FROM months
