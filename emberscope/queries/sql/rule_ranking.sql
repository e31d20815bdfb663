SELECT *, total_time / nullif(sum(total_time) OVER (), 0) AS time_share,
       rank() OVER (ORDER BY total_time DESC) AS time_rank, effective_runs = 0 AS never_effective
FROM (
    SELECT rule, count(*) AS executions, sum(effective_time)::BIGINT AS effective_time,
           sum(total_time)::BIGINT AS total_time, sum(effective_runs)::BIGINT AS effective_runs,
           sum(total_runs)::BIGINT AS total_runs
    FROM final_rule_sums GROUP BY rule
)
