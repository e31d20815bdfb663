SELECT log_id, ordinal, span_id AS execution_id, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no, count(*) AS lines, closed_by
FROM span_lines GROUP BY ALL
