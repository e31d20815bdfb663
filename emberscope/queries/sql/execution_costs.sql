SELECT log_id, execution_id, e.default_name AS execution_name,
       coalesce(o.completions, 0) AS completions, elapse, count(t.line_no) AS tasks,
       coalesce(sum(run_ms), 0)::BIGINT AS run_ms, coalesce(sum(cpu_ns), 0)::BIGINT AS cpu_ns,
       coalesce(sum(shuffle_read), 0)::BIGINT AS shuffle_read_bytes,
       coalesce(sum(written), 0)::BIGINT AS shuffle_write_bytes
FROM executions e
LEFT JOIN owned_elapse o USING (log_id, execution_id)
LEFT JOIN stored_tasks t USING (log_id, execution_id)
GROUP BY ALL
