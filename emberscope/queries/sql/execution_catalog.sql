SELECT log_id, line_no, row_number() OVER (PARTITION BY log_id ORDER BY line_no) - 1 AS ordinal,
       execution_id, description, default_name, tagged_name, tag, label
FROM lines WHERE kind = 'start'
