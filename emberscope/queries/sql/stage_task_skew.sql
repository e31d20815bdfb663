SELECT log_id, stage_id, attempt, count(*) AS tasks, median(run_ms::DOUBLE) AS median_ms,
       max(run_ms) AS max_ms, max_ms / nullif(median_ms, 0) AS time_skew,
       max(shuffle_read) / nullif(sum(shuffle_read), 0) AS top_read_share
FROM stored_tasks
WHERE reason = 'Success' AND run_ms IS NOT NULL AND stage_id IS NOT NULL AND attempt IS NOT NULL
GROUP BY log_id, stage_id, attempt
