WITH entries AS (
    SELECT execution_id, process_name, start_time, rows_processed,
           CASE WHEN count(*) OVER recent = 10 THEN sum(rows_processed) OVER recent END AS ten_runs
    FROM execution_log
    WHERE status = 'SUCCESS' AND rows_processed IS NOT NULL
    WINDOW recent AS (PARTITION BY process_name ORDER BY start_time, execution_id
                      ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (ten_runs), ten_runs / 10 AS baseline_rows,
       CASE WHEN ten_runs IS NULL THEN 'no_baseline'
            WHEN rows_processed::HUGEINT * 10 > ten_runs * 2 THEN 'spike'
            WHEN rows_processed::HUGEINT * 20 < ten_runs THEN 'drop'
            ELSE 'normal' END AS verdict
FROM entries
