SELECT log_id, execution_id,
       row_number() OVER (PARTITION BY log_id ORDER BY execution_id) AS column_no,
       CASE WHEN count(*) OVER (PARTITION BY log_id, lower(label)) > 1
            THEN label || '_' || execution_id ELSE label END AS heading,
       elapse
FROM executions JOIN owned_elapse USING (log_id, execution_id)
