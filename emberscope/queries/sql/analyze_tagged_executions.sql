SELECT log_id, ordinal, span_tagged_name AS execution_name,
       coalesce(any_value(names), 0) AS stage_rows, count(*) FILTER (kind = 'task') AS task_rows,
       sum(duration_ms)::BIGINT AS elapse
FROM span_lines
LEFT JOIN (
    SELECT log_id, ordinal, count(DISTINCT [name]) AS names
    FROM span_lines JOIN metrics USING (log_id, line_no) GROUP BY ALL
) USING (log_id, ordinal)
GROUP BY ALL HAVING bool_or(has_stages)
