WITH entries AS (
    SELECT *, NULL AS since FROM execution_log
    UNION ALL BY NAME
    (SELECT execution_id, batch_id, process_name, layer, 'STARTED' AS status,
            called_at AS start_time, call_no AS since
     FROM log_calls ANTI JOIN execution_log USING (execution_id)
     WHERE call_type = 'START'
     QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY call_no) = 1)
),
ended AS (
    SELECT execution_id, e.batch_id, e.process_name, e.layer,
           coalesce(c.status, 'SUCCESS') AS status, e.start_time, c.called_at AS end_time,
           coalesce(c.rows_processed, 0) AS rows_processed, c.error_message
    FROM entries e JOIN log_calls c USING (execution_id)
    WHERE call_type = 'END' AND (since IS NULL OR call_no > since)
    QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY call_no DESC) = 1
)
SELECT * FROM ended
UNION ALL BY NAME
SELECT * EXCLUDE (since) FROM entries ANTI JOIN ended USING (execution_id)
