SELECT execution_id, batch_id, process_name, start_time,
       coalesce((SELECT max(last_processed_timestamp) FROM watermark_writes w
                 WHERE w.process_name = e.process_name AND last_processed_timestamp <= start_time),
                TIMESTAMP '1900-01-01') AS fallback_timestamp
FROM execution_log e
WHERE status = 'SUCCESS'
  AND NOT EXISTS (SELECT 1 FROM watermark_writes w
                  WHERE w.process_name = e.process_name AND last_batch_id = batch_id
                    AND last_processed_timestamp IS NOT NULL)
