SELECT (3 - bit_count(grouping(user_name, app_name, day)))::INTEGER AS level, user_name, app_name, day,
       count(DISTINCT log_id) AS logs, count(*) AS tasks, coalesce(sum(run_ms), 0)::BIGINT AS run_ms,
       coalesce(sum(cpu_ns), 0) / 1e9 AS cpu_seconds
FROM (
    SELECT log_id, run_ms, cpu_ns, CASE WHEN finish_time > 0 THEN epoch_ms(finish_time)::DATE END AS day
    FROM stored_tasks
)
LEFT JOIN (
    SELECT DISTINCT ON (log_id) log_id, user_name, app_name
    FROM lines WHERE event = 'SparkListenerApplicationStart' ORDER BY line_no
) USING (log_id)
GROUP BY ROLLUP (user_name, app_name, day) HAVING count(*) > 0
