SELECT log_id, line_no, coalesce(f.line, s.line) AS line,
       CASE WHEN s.line IS NULL THEN 'inserted' WHEN s.line != f.line THEN 'updated'
            ELSE 'kept' END AS action
FROM log_lines s
FULL JOIN (SELECT DISTINCT log_id, line_no, line FROM log_feed) f USING (log_id, line_no)
