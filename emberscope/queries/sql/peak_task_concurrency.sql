SELECT log_id, max(running)::BIGINT AS peak_tasks,
       first(instant ORDER BY running DESC, instant) AS peak_at_ms,
       (sum(lasting) FILTER (running > 0))::BIGINT AS active_ms,
       sum(lasting * running) / active_ms AS mean_running
FROM (
    SELECT log_id, instant, sum(sum(step)) OVER w AS running, lead(instant) OVER w - instant AS lasting
    FROM (
        SELECT log_id, unnest([launch_time, finish_time]) AS instant, unnest([1, -1]) AS step
        FROM stored_tasks WHERE slot_ms > 0
    )
    GROUP BY log_id, instant
    WINDOW w AS (PARTITION BY log_id ORDER BY instant)
)
GROUP BY log_id
