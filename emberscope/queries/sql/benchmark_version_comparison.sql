SELECT *, CASE WHEN min(mean_value) OVER w > 0 THEN mean_value / min(mean_value) OVER w END
              AS ratio_to_best
FROM (
    SELECT label, name, spark_version, count(*) AS runs, min(total) AS min_value,
           max(total) AS max_value, sum(total)::DOUBLE / count(*) AS mean_value
    FROM (
        SELECT log_id, execution_id, benchmark AS label, name, sum(value) AS total
        FROM executions JOIN metrics USING (log_id, execution_id) GROUP BY ALL
    )
    LEFT JOIN (
        SELECT log_id, first(spark_version ORDER BY line_no) AS spark_version
        FROM lines WHERE event = 'SparkListenerLogStart' GROUP BY ALL
    ) USING (log_id)
    WHERE label IS NOT NULL AND name IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY label, name)
