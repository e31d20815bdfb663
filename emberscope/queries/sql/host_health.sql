SELECT host, count(*) AS tasks, count(*) FILTER (has_failed) AS failed,
       sum(cpu_ns) FILTER (run_ms IS NOT NULL)
           / nullif(1e6 * sum(run_ms) FILTER (cpu_ns IS NOT NULL), 0) AS cpu_share,
       avg(relative_time) AS slowdown
FROM stored_tasks
LEFT JOIN (
    SELECT log_id, line_no, run_ms / avg(run_ms) OVER w AS relative_time
    FROM stored_tasks
    WHERE reason = 'Success' AND run_ms > 0 AND stage_id IS NOT NULL AND attempt IS NOT NULL
    WINDOW w AS (PARTITION BY log_id, stage_id, attempt)
    QUALIFY count(*) OVER w > 1
) USING (log_id, line_no)
GROUP BY host
