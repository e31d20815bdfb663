SELECT path, row_no, label, n[1] AS remote_blocks_fetched, n[2] AS local_blocks_fetched,
       n[3] AS fetch_wait_time, n[4] AS remote_bytes_read, n[5] AS remote_bytes_read_to_disk,
       n[6] AS local_bytes_read, n[7] AS total_records_read, n[8] AS remote_requests_duration,
       n[9] AS shuffle_bytes_written, n[10] AS shuffle_write_time, n[11] AS shuffle_records_written,
       n[12] AS executor_run_time, n[13] AS executor_cpu_time, n[14] AS finish_time,
       texts[15] AS locality
FROM (
    SELECT *, list_transform(header, lambda heading: replace(lower(heading), ' ', '_')) AS headings,
           list_transform([
               'remote_blocks_fetched', 'local_blocks_fetched', 'fetch_wait_time',
               'remote_bytes_read', 'remote_bytes_read_to_disk', 'local_bytes_read',
               'total_records_read', 'remote_requests_duration', 'shuffle_bytes_written',
               'shuffle_write_time', 'shuffle_records_written', 'executor_run_time',
               'executor_cpu_time', 'finish_time', 'locality'
           ], lambda wanted: cells[list_position(headings, wanted)]) AS texts,
           list_transform(texts, lambda text: try_cast(regexp_extract(text, '^-?\d+$') AS BIGINT)) AS n
    FROM csv_rows WHERE report = 'task'
)
