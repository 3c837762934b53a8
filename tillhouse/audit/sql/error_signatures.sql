WITH failures AS (
    SELECT *, regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '#', 'g') AS masked
    FROM execution_log WHERE status = 'FAILED'
)
SELECT process_name, coalesce(nullif(trim(masked, ' '), ''), '(none)') AS signature,
       count(*) AS failures, count(DISTINCT batch_id) AS batches,
       min(start_time) AS first_seen, max(start_time) AS last_seen,
       first(execution_id ORDER BY start_time DESC, execution_id) AS latest_execution_id
FROM failures
GROUP BY ALL
