SELECT (row_number() OVER (ORDER BY start_time DESC, execution_id))::INT AS recency_rank,
       execution_id, process_name, status, start_time, rows_processed
FROM execution_log
QUALIFY recency_rank <= 5
