SELECT log_id, ordinal, span_id AS execution_id, span_name AS execution_name
FROM span_lines GROUP BY ALL HAVING bool_or(has_stages)
