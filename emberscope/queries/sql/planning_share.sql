SELECT log_id, execution_id, rule_ns, top_rule, elapse,
       CASE WHEN elapse >= 0 THEN rule_ns / nullif(rule_ns + 1e6 * elapse, 0) END AS planning_share
FROM (
    SELECT log_id, execution_id, sum(total_time)::BIGINT AS rule_ns,
           first(rule ORDER BY total_time DESC, rule) AS top_rule
    FROM final_rule_sums GROUP BY ALL
)
LEFT JOIN owned_elapse USING (log_id, execution_id)
