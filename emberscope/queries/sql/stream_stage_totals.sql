SELECT log_id, name, sum(value) AS value, count(*) AS entries
FROM all_metrics WHERE source = 'feed' GROUP BY ALL
