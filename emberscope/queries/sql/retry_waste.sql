SELECT log_id, execution_id, reason, count(*) AS tasks, count(DISTINCT stage_id) AS stages,
       sum(slot_ms)::BIGINT AS wasted_ms, sum(slot_ms) / nullif(any_value(all_ms), 0) AS wasted_share
FROM (SELECT *, sum(slot_ms) OVER (PARTITION BY log_id, execution_id) AS all_ms FROM stored_tasks)
WHERE reason != 'Success' GROUP BY ALL
