SELECT log_id, min(time_ms) AS first_start_ms, max(time_ms) AS last_start_ms, count(*) AS starts
FROM (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY log_id ORDER BY time_ms) AS burst
    FROM (
        SELECT log_id, time_ms,
               time_ms - lag(time_ms) OVER (PARTITION BY log_id ORDER BY time_ms) AS pause
        FROM feed WHERE kind = 'start' AND time_ms IS NOT NULL
    )
)
GROUP BY log_id, burst
