SELECT log_id, line_no, stage_id, attempt AS stage_attempt_id, task_id,
       m[1] AS remote_blocks_fetched, m[2] AS local_blocks_fetched, fetch_wait AS fetch_wait_time,
       remote_bytes AS remote_bytes_read, m[3] AS remote_bytes_read_to_disk,
       local_bytes AS local_bytes_read, m[4] AS total_records_read, m[5] AS remote_requests_duration,
       m[6] AS corrupt_merged_block_chunks, m[7] AS merged_fetch_fallback_count,
       m[8] AS merged_remote_blocks_fetched, m[9] AS merged_local_blocks_fetched,
       m[10] AS merged_remote_chunks_fetched, m[11] AS merged_local_chunks_fetched,
       m[12] AS merged_remote_bytes_read, m[13] AS merged_local_bytes_read,
       m[14] AS merged_remote_requests_duration,
       written AS shuffle_bytes_written, m[15] AS shuffle_write_time,
       m[16] AS shuffle_records_written,
       run_ms AS executor_run_time, cpu_ns AS executor_cpu_time, finish_time, locality
FROM (
    SELECT *, list_transform(
        list_transform([
            'Remote Blocks Fetched', 'Local Blocks Fetched', 'Remote Bytes Read To Disk',
            'Total Records Read', 'Remote Requests Duration'
        ], lambda field: 'Shuffle Read Metrics/' || field)
        || list_transform([
            'Corrupt Merged Block Chunks', 'Merged Fetch Fallback Count',
            'Merged Remote Blocks Fetched', 'Merged Local Blocks Fetched',
            'Merged Remote Chunks Fetched', 'Merged Local Chunks Fetched',
            'Merged Remote Bytes Read', 'Merged Local Bytes Read', 'Merged Remote Requests Duration'
        ], lambda field: 'Shuffle Read Metrics/Push Based Shuffle/' || field)
        || ['Shuffle Write Metrics/Shuffle Write Time', 'Shuffle Write Metrics/Shuffle Records Written'],
        lambda field: try_cast(
            regexp_extract(json_extract(j, '/Task Metrics/' || field)::VARCHAR, '^-?\d+$') AS BIGINT
        )
    ) AS m
    FROM stored_tasks
)
