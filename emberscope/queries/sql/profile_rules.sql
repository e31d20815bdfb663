WITH tags AS (
    SELECT DISTINCT log_id, tag FROM all_updates
    WHERE source = 'stored' AND starts_with(lower(tag), '--tag')
),
counted AS (SELECT * FROM all_rule_sums JOIN tags USING (log_id, tag) WHERE source = 'stored' AND latest)
SELECT log_id, rule, tag, regexp_replace(tag, '(?s)^.*tag_([A-Za-z0-9]*).*$', '\1') AS label,
       effective_time, total_time, effective_runs, total_runs
FROM tags
JOIN (SELECT DISTINCT log_id, rule FROM counted) USING (log_id)
LEFT JOIN counted USING (log_id, tag, rule)
