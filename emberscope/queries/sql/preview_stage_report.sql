SELECT row_number() OVER (ORDER BY log_id, name NULLS FIRST) AS row_no, log_id, name,
       sum(value) AS value
FROM metrics GROUP BY log_id, name
QUALIFY row_no <= 100
