SELECT log_id, tag, unnest(['effectivetime', 'totaltime', 'effectiverun', 'totalrun']) AS measure,
       row_no, rule, unnest([effective_time, total_time, effective_runs, total_runs]) AS value
FROM all_rule_rows WHERE source = 'stored' AND latest
