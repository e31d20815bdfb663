SELECT log_id, line_no, CASE WHEN event IS NULL THEN 'quarantine' ELSE 'events' END AS target,
       event, execution_id, job_id, any_stage_id AS stage_id, task_id
FROM lines
