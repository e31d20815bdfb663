SELECT log_id, line_no, execution_id, tag, length(plan_text) AS plan_chars,
       coalesce(len(timing_lines), 0) AS rule_rows, latest
FROM all_updates WHERE source = 'stored'
