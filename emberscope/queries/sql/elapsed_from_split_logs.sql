SELECT folder, path, row_number() OVER (PARTITION BY folder ORDER BY path) AS column_no,
       split_part(split_part(file_name, '.', 1), '_', 3) AS heading, elapse
FROM (
    SELECT log_id AS path, regexp_extract(log_id, '(?s)^(.*)/', 1) AS folder,
           split_part(log_id, '/', -1) AS file_name, sum(duration_ms)::BIGINT AS elapse
    FROM all_lines WHERE source = 'split' GROUP BY log_id HAVING bool_or(has_stages)
)
WHERE starts_with(file_name, 'single_event') AND contains(file_name, 'execId')
