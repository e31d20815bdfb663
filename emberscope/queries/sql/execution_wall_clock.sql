SELECT log_id, execution_id, end_ms - time_ms AS wall_ms, elapse,
       coalesce(busy, 0)::BIGINT AS busy_ms, wall_ms - busy_ms AS idle_ms
FROM executions
LEFT JOIN owned_elapse USING (log_id, execution_id)
LEFT JOIN (
    SELECT log_id, execution_id, first(time_ms ORDER BY line_no) AS end_ms
    FROM lines WHERE kind = 'end' GROUP BY ALL
) USING (log_id, execution_id)
LEFT JOIN (
    SELECT log_id, execution_id,
           sum(greatest(completion_ms - greatest(submission_ms, reached), 0)) AS busy
    FROM (
        SELECT *, max(completion_ms) OVER (
            PARTITION BY log_id, execution_id ORDER BY submission_ms, line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached
        FROM completions WHERE duration_ms > 0
    )
    GROUP BY ALL
) USING (log_id, execution_id)
