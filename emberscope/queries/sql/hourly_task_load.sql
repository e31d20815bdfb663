SELECT hour_start_ms, count(*) AS tasks, count(DISTINCT log_id) AS logs,
       sum(least(finish_time, hour_start_ms + 3600000) - greatest(launch_time, hour_start_ms))::BIGINT
           AS busy_ms,
       busy_ms / 3600000 AS mean_running
FROM (
    SELECT log_id, launch_time, finish_time,
           unnest(range(launch_time // 3600000 * 3600000, finish_time, 3600000)) AS hour_start_ms
    FROM stored_tasks WHERE slot_ms > 0
)
GROUP BY hour_start_ms
