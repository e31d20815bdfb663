SELECT log_id, count(*) AS lines, count(*) - count(event) AS broken_lines,
       count(event) - count(DISTINCT line) FILTER (event IS NOT NULL) AS repeated_events,
       count(*) FILTER (event = 'SparkListenerApplicationEnd') > 0 AS finished,
       count(DISTINCT execution_id) FILTER (kind IN ('start', 'end'))
           - count(DISTINCT execution_id) FILTER (kind = 'end') AS unclosed_executions,
       count(DISTINCT execution_id) FILTER (kind IN ('start', 'end'))
           - count(DISTINCT execution_id) FILTER (kind = 'start') AS orphan_ends,
       count(DISTINCT stage_id) FILTER (kind = 'stage' AND listed IS NULL) AS unlisted_stages
FROM lines
LEFT JOIN (SELECT log_id, listed_id AS stage_id, true AS listed FROM owners WHERE source = 'stored')
    USING (log_id, stage_id)
GROUP BY log_id
