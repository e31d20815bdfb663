SELECT log_id, ordinal, 'single_event' || ordinal || '_' || span_name || '.txt' AS file_name,
       row_number() OVER (PARTITION BY log_id, ordinal ORDER BY line_no) AS position, line
FROM span_lines
