SELECT path,
       CASE WHEN NOT (starts_with(file_name, 'single_event') AND contains(file_name, 'execId')) THEN 'ignored'
            WHEN has_stages THEN 'written' ELSE 'skipped' END AS status,
       CASE WHEN status = 'written' THEN split_part(split_part(file_name, '.', 1), '_', 3)
           || '/elapse' || regexp_replace(file_name, '\.[^.]*$', '') END AS report,
       CASE WHEN status = 'written' THEN total END AS elapse
FROM (
    SELECT log_id AS path, split_part(log_id, '/', -1) AS file_name,
           bool_or(has_stages) AS has_stages, sum(duration_ms)::BIGINT AS total
    FROM all_lines WHERE source = 'split' GROUP BY log_id
)
