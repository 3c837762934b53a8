WITH runs AS (
    SELECT batch_id, min(start_time) AS started_at, max(end_time) AS ended_at,
           count(*) AS step_count, coalesce(sum(rows_processed), 0)::BIGINT AS rows_processed,
           coalesce(list(process_name) FILTER (status = 'SUCCESS'), []) AS done,
           list(error_message ORDER BY start_time, execution_id) FILTER (status = 'FAILED')
               AS errors
    FROM execution_log GROUP BY batch_id
),
resumed AS (
    SELECT *,
           [s FOR s IN ['Extract_Source_to_Raw', 'Load_Dimensions', 'Load_Facts', 'Aggregate_Gold']
            IF NOT list_contains(done, s)][1] AS resume_step
    FROM runs
)
SELECT batch_id, started_at, ended_at, step_count, rows_processed,
       CASE WHEN resume_step IS NULL THEN 'SUCCESS'
            WHEN len(errors) > 0 THEN 'FAILED'
            ELSE 'UNFINISHED' END AS outcome,
       resume_step, errors[1] AS error_message
FROM resumed
