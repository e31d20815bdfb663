SELECT log_id, tag, rule, line_no, effective_time, total_time, effective_runs, total_runs
FROM all_rule_sums WHERE source = 'feed' AND latest
