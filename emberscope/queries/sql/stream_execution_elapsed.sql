SELECT log_id, execution_id, count(*) AS completions, sum(duration_ms)::BIGINT AS elapse
FROM work WHERE source = 'feed' AND kind = 'stage' GROUP BY ALL
