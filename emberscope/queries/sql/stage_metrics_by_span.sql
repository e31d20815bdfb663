-- What compare_from_lz4 returns once log_lines holds the decoded archives, named by path.
WITH totals AS (
    SELECT log_id, ordinal, name, sum(value) AS value
    FROM span_lines JOIN metrics USING (log_id, line_no) GROUP BY ALL
),
queries AS (
    SELECT log_id, ordinal, first(label ORDER BY line_no) AS label
    FROM span_lines GROUP BY ALL HAVING bool_or(has_stages)
)
SELECT q.log_id AS path, n.name, q.ordinal, label, value
FROM queries q
JOIN (SELECT DISTINCT log_id, name FROM totals) n ON n.log_id = q.log_id
LEFT JOIN totals t
    ON t.log_id = q.log_id AND t.ordinal = q.ordinal AND t.name IS NOT DISTINCT FROM n.name
