SELECT log_id, previous + 1 AS first_missing, line_no - 1 AS last_missing,
       line_no - previous - 1 AS lines
FROM (
    SELECT log_id, line_no, lag(line_no, 1, 0) OVER (PARTITION BY log_id ORDER BY line_no) AS previous
    FROM log_feed WHERE line_no > 0
)
WHERE line_no > previous + 1
