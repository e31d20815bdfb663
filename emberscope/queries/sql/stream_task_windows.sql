SELECT log_id, (finish_time // 300000 - slides_back) * 300000 AS window_start_ms, count(*) AS tasks,
       count(*) FILTER (has_failed) AS failed, coalesce(sum(run_ms), 0)::BIGINT AS run_ms,
       coalesce(sum(written), 0)::BIGINT AS shuffle_write_bytes
FROM tasks, (VALUES (0), (1)) slides(slides_back)
WHERE source = 'feed' AND finish_time > 0 GROUP BY ALL
