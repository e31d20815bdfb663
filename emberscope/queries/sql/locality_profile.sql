SELECT log_id, count(*) FILTER (locality = 'PROCESS_LOCAL') AS process_local,
       count(*) FILTER (locality = 'NODE_LOCAL') AS node_local,
       count(*) FILTER (locality = 'RACK_LOCAL') AS rack_local,
       count(*) FILTER (locality = 'NO_PREF') AS no_pref,
       count(*) FILTER (locality = 'ANY') AS any_host,
       count(*) - process_local - node_local - rack_local - no_pref - any_host AS other_locality,
       coalesce(sum(remote_bytes), 0) / nullif(sum(shuffle_read), 0) AS remote_share,
       coalesce(sum(fetch_wait), 0) / nullif(sum(run_ms), 0) AS fetch_wait_share
FROM stored_tasks GROUP BY log_id
