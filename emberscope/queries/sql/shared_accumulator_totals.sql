SELECT log_id, name, count(DISTINCT accumulator_id) AS accumulators, sum(value) AS summed,
       sum(value) FILTER (from_last = 1) AS counted_once, summed - counted_once AS excess
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY log_id, name, accumulator_id ORDER BY line_no DESC, position DESC
    ) AS from_last
    FROM metrics WHERE accumulator_id IS NOT NULL AND value IS NOT NULL
)
GROUP BY log_id, name
