SELECT log_id, line_no, kind, stage_id, execution_id FROM work WHERE source = 'stored'
UNION ALL
SELECT log_id, line_no, kind, NULL, CASE kind WHEN 'job' THEN job_execution_id ELSE execution_id END
FROM lines WHERE kind IN ('start', 'end', 'update', 'job')
