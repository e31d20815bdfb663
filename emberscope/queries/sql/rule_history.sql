SELECT log_id, line_no, execution_id, rule, effective_time, total_time, effective_runs, total_runs,
       total_time - lag(total_time) OVER (PARTITION BY log_id, execution_id, rule ORDER BY line_no)
           AS added_time
FROM all_rule_sums WHERE source = 'stored' AND execution_id IS NOT NULL
