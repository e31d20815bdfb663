SELECT log_id, root AS root_id, count(*) AS members,
       coalesce(sum(completions), 0)::BIGINT AS completions, sum(elapse)::BIGINT AS elapse,
       (sum(elapse) FILTER (execution_id != root))::BIGINT AS nested_elapse
FROM (
    SELECT log_id, execution_id, coalesce(root_id, execution_id) AS root, completions, elapse
    FROM executions FULL JOIN owned_elapse USING (log_id, execution_id)
)
WHERE execution_id IS NOT NULL GROUP BY ALL
