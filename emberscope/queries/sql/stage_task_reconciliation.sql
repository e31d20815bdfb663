SELECT log_id, stage_id, attempt, declared_tasks, stage_run_ms, coalesce(ended, 0) AS tasks,
       coalesce(ran, 0)::BIGINT AS task_run_ms,
       CASE WHEN stage_run_ms IS NULL THEN 'no_completion' WHEN ended IS NULL THEN 'no_tasks'
            WHEN stage_run_ms = task_run_ms THEN 'match' ELSE 'mismatch' END AS status
FROM (
    SELECT log_id, stage_id, attempt, num_tasks AS declared_tasks, (
        SELECT coalesce(sum(value), 0) FROM metrics m
        WHERE m.log_id = c.log_id AND m.line_no = c.line_no
          AND name = 'internal.metrics.executorRunTime'
    ) AS stage_run_ms
    FROM completions c
    QUALIFY line_no = max(line_no) OVER (PARTITION BY log_id, stage_id, attempt)
)
FULL JOIN (
    SELECT log_id, stage_id, attempt, count(*) AS ended, sum(run_ms) AS ran
    FROM stored_tasks GROUP BY ALL
) USING (log_id, stage_id, attempt)
WHERE stage_id IS NOT NULL AND attempt IS NOT NULL
