SELECT log_id, line_no, line FROM log_lines
EXCEPT SELECT log_id, line_no, line FROM span_lines WHERE ordinal = 0
