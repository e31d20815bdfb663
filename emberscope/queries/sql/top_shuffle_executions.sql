SELECT day, (row_number() OVER (
           PARTITION BY day ORDER BY shuffle_write_bytes DESC, log_id, execution_id
       ))::INTEGER AS place,
       * EXCLUDE (day)
FROM (
    SELECT epoch_ms(e.time_ms)::DATE AS day, log_id, execution_id, e.default_name AS execution_name,
           sum(written)::BIGINT AS shuffle_write_bytes,
           coalesce(sum(spilled), 0)::BIGINT AS spilled_bytes
    FROM executions e JOIN stored_tasks USING (log_id, execution_id)
    WHERE e.time_ms IS NOT NULL GROUP BY ALL HAVING sum(written) > 0
)
QUALIFY place <= 10
