SELECT e.execution_id, e.layer, e.process_name, e.start_time,
       count(*) AS blocker_count, max(b.end_time) AS free_at
FROM execution_log e
JOIN execution_log b
  ON b.layer = e.layer AND b.batch_id <> e.batch_id
 AND b.start_time <= e.start_time AND e.start_time < b.end_time
GROUP BY ALL
