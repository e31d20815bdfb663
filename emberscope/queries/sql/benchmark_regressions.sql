SELECT *, CASE WHEN baseline > 0 THEN elapse / baseline END AS ratio,
       coalesce(ratio > 1.5, false) AS regressed
FROM (
    SELECT log_id, execution_id, benchmark AS label, time_ms AS start_ms, elapse,
           median(elapse::DOUBLE) OVER (
               PARTITION BY benchmark ORDER BY time_ms, log_id, execution_id
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
           ) AS baseline
    FROM executions JOIN owned_elapse USING (log_id, execution_id)
    WHERE benchmark IS NOT NULL AND time_ms IS NOT NULL AND elapse IS NOT NULL
)
