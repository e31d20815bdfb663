SELECT log_id, sum(duration_ms)::BIGINT AS elapse FROM lines GROUP BY ALL
