SELECT udf, count(DISTINCT (log_id, execution_id)) AS executions, count(DISTINCT log_id) AS logs,
       count(line_no) AS tasks, coalesce(sum(run_ms), 0)::BIGINT AS run_ms,
       coalesce(sum(cpu_ns), 0)::BIGINT AS cpu_ns
FROM execution_calls LEFT JOIN stored_tasks USING (log_id, execution_id)
GROUP BY udf
