SELECT log_id, execution_id,
       CASE WHEN s.line_no IS NULL THEN 'end_only' WHEN e.line_no IS NULL THEN 'open'
            ELSE 'finished' END AS status,
       s.default_name AS execution_name, s.time_ms AS start_ms, e.time_ms AS end_ms,
       e.time_ms - s.time_ms AS wall_ms
FROM (SELECT * FROM all_executions WHERE source = 'feed') s
FULL JOIN (
    SELECT DISTINCT ON (log_id, execution_id) * FROM feed
    WHERE kind = 'end' AND execution_id IS NOT NULL ORDER BY line_no
) e USING (log_id, execution_id)
