SELECT udf, coalesce(paths, 0) AS scripts, coalesce(matches, 0)::BIGINT AS script_calls,
       coalesce(runs, 0) AS executions, last_run_ms,
       CASE WHEN runs IS NULL THEN 'never_run' WHEN paths IS NULL THEN 'not_in_scripts'
            ELSE 'used' END AS status
FROM (SELECT "call" AS udf, count(*) AS paths, sum(occurrences) AS matches
      FROM script_calls WHERE mode = 'short' GROUP BY ALL)
FULL JOIN (SELECT udf, count(*) AS runs, max(time_ms) AS last_run_ms
           FROM execution_calls GROUP BY ALL) USING (udf)
