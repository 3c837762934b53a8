WITH steps (process_name) AS (
    VALUES ('Extract_Source_to_Raw'), ('Load_Dimensions'), ('Load_Facts'), ('Aggregate_Gold')
),
last_writes AS (
    SELECT *, count(*) OVER (PARTITION BY process_name) AS writes FROM watermark_writes
    QUALIFY row_number() OVER (PARTITION BY process_name ORDER BY write_no DESC) = 1
)
SELECT process_name, last_processed_timestamp, last_batch_id,
       coalesce(last_processed_timestamp, TIMESTAMP '1900-01-01') AS resume_from,
       coalesce(writes, 0) AS write_count
FROM last_writes FULL JOIN steps USING (process_name)
