WITH queries AS (
    SELECT log_id, execution_id,
           row_number() OVER (PARTITION BY log_id ORDER BY execution_id) AS column_no,
           CASE WHEN count(*) OVER (PARTITION BY log_id, lower(label)) > 1
                THEN label || '_' || execution_id ELSE label END AS heading
    FROM executions JOIN owned_elapse USING (log_id, execution_id)
),
totals AS (
    SELECT log_id, execution_id, name, sum(value) AS value
    FROM metrics JOIN queries USING (log_id, execution_id) GROUP BY ALL
)
SELECT q.log_id, n.name, q.execution_id, column_no, heading, value
FROM queries q
JOIN (SELECT DISTINCT log_id, name FROM totals) n ON n.log_id = q.log_id
LEFT JOIN totals t
    ON t.log_id = q.log_id AND t.execution_id = q.execution_id AND t.name IS NOT DISTINCT FROM n.name
