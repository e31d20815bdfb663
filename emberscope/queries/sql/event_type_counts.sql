SELECT log_id, event, count(*) AS lines, sum(strlen(line))::BIGINT AS bytes,
       max(strlen(line)) AS longest
FROM lines GROUP BY ALL
