SELECT log_id, report_kind AS kind, report_kind || log_id AS report,
       CASE report_kind
           WHEN 'stage' THEN (SELECT count(DISTINCT [name]) FROM metrics m WHERE m.log_id = l.log_id)
           WHEN 'task' THEN (SELECT count(*) FROM stored_tasks t WHERE t.log_id = l.log_id)
           ELSE 1
       END AS data_rows
FROM (SELECT DISTINCT log_id FROM log_lines) l, (VALUES ('stage'), ('task'), ('elapse')) k(report_kind)
