WITH entries AS (
    SELECT *,
           lead(start_time) OVER in_order AS next_start,
           row_number() OVER in_order
           - row_number() OVER (PARTITION BY process_name, status ORDER BY start_time, execution_id)
               AS series
    FROM execution_log
    WHERE status IN ('SUCCESS', 'FAILED')
    WINDOW in_order AS (PARTITION BY process_name ORDER BY start_time, execution_id)
),
outages AS (
    SELECT process_name,
           first(execution_id ORDER BY start_time, execution_id) AS first_execution_id,
           min(start_time) AS failed_at, count(*) AS failures,
           CASE WHEN count(next_start) = count(*) THEN max(next_start) END AS recovered_at
    FROM entries WHERE status = 'FAILED'
    GROUP BY process_name, series
)
SELECT *, (epoch_us(recovered_at) - epoch_us(failed_at)) / 1e6 AS outage_seconds FROM outages
