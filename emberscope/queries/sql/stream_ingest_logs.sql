SELECT DISTINCT log_id, line_no, CASE WHEN event IS NULL THEN 'quarantine' ELSE 'events' END AS target,
       event, timezone('UTC', shipped_at)::DATE AS shipped_day, strlen(feed.line) AS line_bytes
FROM feed JOIN log_feed USING (log_id, line_no)
