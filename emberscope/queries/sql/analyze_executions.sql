SELECT log_id, ordinal, span_name AS execution_name, name, sum(value) AS value
FROM span_lines JOIN metrics USING (log_id, line_no)
GROUP BY ALL
