SELECT log_id, execution_id, name, sum(value) AS value FROM metrics GROUP BY ALL
