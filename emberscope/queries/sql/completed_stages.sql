SELECT log_id, line_no, stage_id, attempt, num_tasks, submission_ms, completion_ms, duration_ms,
       failure_reason, coalesce(len(entries), 0) AS accumulables
FROM completions
