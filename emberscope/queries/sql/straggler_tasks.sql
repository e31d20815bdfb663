SELECT log_id, line_no, stage_id, task_id, host, run_ms, median(run_ms::DOUBLE) OVER w AS median_ms,
       read_bytes, read_bytes > 2 * median(read_bytes::DOUBLE) OVER w AS more_data
FROM (SELECT *, coalesce(input_bytes, 0) + shuffle_read AS read_bytes FROM stored_tasks)
WHERE reason = 'Success' AND run_ms IS NOT NULL AND stage_id IS NOT NULL AND attempt IS NOT NULL
WINDOW w AS (PARTITION BY log_id, stage_id, attempt)
QUALIFY run_ms > 2 * median_ms
