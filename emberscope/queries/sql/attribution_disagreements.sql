SELECT log_id, line_no, w.kind, w.stage_id, span_id AS span_execution_id, w.execution_id AS owner_id
FROM work w LEFT JOIN span_lines USING (log_id, line_no)
WHERE w.source = 'stored' AND span_id IS DISTINCT FROM w.execution_id
