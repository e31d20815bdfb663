SELECT coalesce(o.log_id, n.log_id) AS log_id, coalesce(o.name, n.name) AS name,
       CASE WHEN o.log_id IS NULL THEN 'added' WHEN n.log_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.value AS old_value, n.value AS new_value
FROM (SELECT log_id, name, sum(value) AS value FROM metrics GROUP BY ALL) o
FULL JOIN (
    SELECT log_id, name, sum(value) AS value
    FROM (
        SELECT * FROM all_metrics WHERE source = 'feed'
        UNION ALL SELECT * FROM metrics ANTI JOIN log_feed USING (log_id, line_no)
    )
    GROUP BY ALL
) n ON o.log_id = n.log_id AND o.name IS NOT DISTINCT FROM n.name
WHERE change != 'changed' OR o.value IS DISTINCT FROM n.value
