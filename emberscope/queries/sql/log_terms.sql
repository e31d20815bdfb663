-- The terms that the other files use: events, executions, owners, spans, names and CSV rows.
WITH RECURSIVE
parsed AS (
    SELECT source, log_id, line_no, line,
           CASE WHEN json_type(j, '$.Event') = 'VARCHAR' THEN j END AS j
    FROM (
        SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS j
        FROM (
            SELECT 'stored' AS source, log_id, line_no, line FROM log_lines
            UNION ALL SELECT DISTINCT 'feed', log_id, line_no, line FROM log_feed
            UNION ALL SELECT 'split', path, line_no, line FROM split_logs
        )
    )
),
typed AS (
    SELECT source, log_id, line_no, line, j ->> '$.Event' AS event,
           list_transform(json_extract(j, [
               '/executionId', '/rootExecutionId', '/time', '/Job ID', '/Stage ID',
               '/Stage Attempt ID', '/Stage Info/Stage ID', '/Stage Info/Stage Attempt ID',
               '/Stage Info/Number of Tasks', '/Stage Info/Submission Time',
               '/Stage Info/Completion Time', '/Task Info/Task ID'
           ]), lambda v: try_cast(regexp_extract(v::VARCHAR, '^-?\d+$') AS BIGINT)) AS n,
           list_transform(json_extract(j, [
               '/description', '/physicalPlanDescription', '/Properties/spark.sql.execution.id',
               '/Stage Info/Failure Reason', '/Spark Version', '/App Name', '/User',
               '/Task End Reason/Reason', '/Task Info/Host', '/Task Info/Locality'
           ]), lambda v: CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END) AS s,
           j
    FROM parsed
),
all_lines AS (
    SELECT source, log_id, line_no, line, event, j,
           CASE event
               WHEN 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart' THEN 'start'
               WHEN 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd' THEN 'end'
               WHEN 'org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate'
                   THEN 'update'
               WHEN 'SparkListenerJobStart' THEN 'job'
               WHEN 'SparkListenerStageCompleted' THEN 'stage'
               WHEN 'SparkListenerTaskEnd' THEN 'task'
               ELSE 'other'
           END AS kind,
           n[1] AS execution_id, n[2] AS root_id, n[3] AS time_ms, n[4] AS job_id,
           coalesce(n[5], n[7]) AS any_stage_id,
           CASE kind WHEN 'task' THEN n[5] WHEN 'stage' THEN n[7] END AS stage_id,
           CASE kind WHEN 'task' THEN n[6] WHEN 'stage' THEN n[8] END AS attempt,
           n[9] AS num_tasks, n[10] AS submission_ms, n[11] AS completion_ms, n[12] AS task_id,
           CASE WHEN kind = 'stage' THEN n[11] - n[10] END AS duration_ms,
           s[1] AS description, s[2] AS plan_text,
           try_cast(regexp_extract(s[3], '^\d{1,18}$') AS BIGINT) AS job_execution_id,
           s[4] AS failure_reason, s[5] AS spark_version, s[6] AS app_name, s[7] AS user_name,
           s[8] AS reason, s[9] AS host, s[10] AS locality,
           coalesce(json_type(j, '/Stage Info') = 'OBJECT', false)
               OR coalesce(json_type(j, '/Stage IDs') = 'ARRAY', false) AS has_stages,
           json_extract(j, '$."Stage Info".Accumulables[*]') AS entries,
           'execId' || coalesce(n[1]::VARCHAR, 'null') || '-' AS name_prefix,
           name_prefix || regexp_replace(coalesce(s[1], ''), '[\s\v"()*\\/:]', '', 'g')[1:20]
               AS default_name,
           name_prefix || 'sql' || regexp_replace(
               split_part(regexp_extract(coalesce(s[1], ''), '[^\s\v]+'), '_', 2), '[-"]', '', 'g'
           ) AS tagged_name,
           regexp_extract(replace(coalesce(s[1], ''), '"', ''), '^[^\s\v|]*') AS tag,
           regexp_replace(default_name, '(?s)^.*execId\d*-([A-Za-z0-9]*).*$', '\1') AS label
    FROM typed
),
lines AS (SELECT * FROM all_lines WHERE source = 'stored'),
feed AS (SELECT * FROM all_lines WHERE source = 'feed'),
all_executions AS (
    SELECT *, nullif(regexp_extract(description, '^/\*(sqlq[A-Za-z0-9]+)', 1), '') AS benchmark
    FROM all_lines
    WHERE kind = 'start' AND execution_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, log_id, execution_id ORDER BY line_no) = 1
),
executions AS (SELECT * FROM all_executions WHERE source = 'stored'),
owners AS (
    SELECT source, log_id, try_cast(regexp_extract(id::VARCHAR, '^-?\d+$') AS BIGINT) AS listed_id,
           job_execution_id AS owner_id
    FROM all_lines, unnest(json_extract(j, '$."Stage IDs"[*]')) AS listed(id)
    WHERE kind = 'job'
    QUALIFY row_number() OVER (
        PARTITION BY source, log_id, listed_id ORDER BY job_id NULLS LAST, line_no
    ) = 1
),
work AS (
    SELECT l.* REPLACE (o.owner_id AS execution_id)
    FROM all_lines l
    LEFT JOIN owners o ON o.source = l.source AND o.log_id = l.log_id AND o.listed_id = l.stage_id
    WHERE l.kind IN ('stage', 'task')
),
completions AS (SELECT * FROM work WHERE source = 'stored' AND kind = 'stage'),
all_metrics AS (
    SELECT source, log_id, line_no, stage_id, attempt, execution_id, position,
           try_cast(regexp_extract((entry -> '/ID')::VARCHAR, '^-?\d+$') AS BIGINT) AS accumulator_id,
           CASE WHEN json_type(entry, '/Name') = 'VARCHAR' THEN entry ->> '/Name' END AS name,
           try_cast(
               regexp_extract(entry ->> '/Value', '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS DECIMAL(30, 6)
           )::DECIMAL(38, 6) AS value
    FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
        FROM work WHERE kind = 'stage'
    )
),
metrics AS (SELECT * FROM all_metrics WHERE source = 'stored'),
tasks AS (
    SELECT * EXCLUDE (m), m[1] AS launch_time, m[2] AS finish_time, m[3] AS run_ms, m[4] AS cpu_ns,
           m[5] AS spilled, m[6] AS input_bytes, m[7] AS remote_bytes, m[8] AS local_bytes,
           m[9] AS fetch_wait, m[10] AS written,
           coalesce(m[7], 0) + coalesce(m[8], 0) AS shuffle_read,
           CASE WHEN 0 < m[1] AND m[1] < m[2] THEN m[2] - m[1] ELSE 0 END AS slot_ms,
           coalesce((j -> '/Task Info/Failed')::VARCHAR = 'true', false) AS has_failed
    FROM (
        SELECT *, list_transform(json_extract(j, [
            '/Task Info/Launch Time', '/Task Info/Finish Time',
            '/Task Metrics/Executor Run Time', '/Task Metrics/Executor CPU Time',
            '/Task Metrics/Disk Bytes Spilled', '/Task Metrics/Input Metrics/Bytes Read',
            '/Task Metrics/Shuffle Read Metrics/Remote Bytes Read',
            '/Task Metrics/Shuffle Read Metrics/Local Bytes Read',
            '/Task Metrics/Shuffle Read Metrics/Fetch Wait Time',
            '/Task Metrics/Shuffle Write Metrics/Shuffle Bytes Written'
        ]), lambda v: try_cast(regexp_extract(v::VARCHAR, '^-?\d+$') AS BIGINT)) AS m
        FROM work WHERE kind = 'task'
    )
),
stored_tasks AS (SELECT * FROM tasks WHERE source = 'stored'),
owned_elapse AS (
    SELECT log_id, execution_id, count(*) AS completions, sum(duration_ms)::BIGINT AS elapse
    FROM completions GROUP BY ALL
),
spans AS (
    SELECT log_id, row_number() OVER (PARTITION BY log_id ORDER BY line_no) - 1 AS ordinal,
           execution_id AS span_id, default_name AS span_name, tagged_name AS span_tagged_name,
           line_no AS from_line,
           CASE next_kind WHEN 'end' THEN next_line WHEN 'start' THEN next_line - 1
                          ELSE 9223372036854775807 END AS to_line,
           CASE WHEN next_kind = 'end' AND next_id = execution_id THEN 'own_end'
                WHEN next_kind = 'end' THEN 'other_end'
                WHEN next_kind = 'start' THEN 'next_start' ELSE 'log_end' END AS closed_by
    FROM (
        SELECT *, lead(kind) OVER w AS next_kind, lead(line_no) OVER w AS next_line,
               lead(execution_id) OVER w AS next_id
        FROM lines WHERE kind IN ('start', 'end')
        WINDOW w AS (PARTITION BY log_id ORDER BY line_no)
    )
    WHERE kind = 'start'
),
span_lines AS (
    SELECT l.*, s.* EXCLUDE (log_id)
    FROM lines l JOIN spans s ON s.log_id = l.log_id AND l.line_no BETWEEN from_line AND to_line
),
all_updates AS (
    SELECT u.source, u.log_id, u.line_no, u.execution_id, u.plan_text, coalesce(e.tag, '') AS tag,
           u.line_no = max(u.line_no) OVER (PARTITION BY u.source, u.log_id, coalesce(e.tag, ''))
               AS latest,
           list_filter(
               string_split(replace(split_part(u.plan_text, 'Rules ===', 2), chr(11), ' '), chr(10)),
               lambda text: regexp_full_match(text, '\s*\S+(\s+\d{1,18}\s+/\s+\d{1,18}){2}\s*')
           ) AS timing_lines
    FROM all_lines u LEFT JOIN all_executions e USING (source, log_id, execution_id)
    WHERE u.kind = 'update'
),
all_rule_rows AS (
    SELECT source, log_id, line_no, execution_id, tag, latest, row_no, w[1] AS rule,
           w[2]::BIGINT AS effective_time, w[4]::BIGINT AS total_time,
           w[5]::BIGINT AS effective_runs, w[7]::BIGINT AS total_runs
    FROM (
        SELECT *, regexp_extract_all(unnest(timing_lines), '\S+') AS w,
               generate_subscripts(timing_lines, 1) AS row_no
        FROM all_updates
    )
),
all_rule_sums AS (
    SELECT source, log_id, line_no, execution_id, tag, latest, rule,
           sum(effective_time)::BIGINT AS effective_time, sum(total_time)::BIGINT AS total_time,
           sum(effective_runs)::BIGINT AS effective_runs, sum(total_runs)::BIGINT AS total_runs
    FROM all_rule_rows GROUP BY ALL
),
final_rule_sums AS (
    SELECT * FROM all_rule_sums WHERE source = 'stored' AND execution_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY log_id, execution_id)
),
call_patterns(mode, pattern) AS (
    VALUES ('full', '[^A-Za-z]([A-Za-z]+\.soj_[^ (]+\([^)]+\))'),
           ('short', '[^A-Za-z_]*([0-9A-Za-z]+\.soj_[^ (]+)\(')
),
script_calls AS (
    SELECT path, mode, "call", count(*) AS occurrences
    FROM (
        SELECT path, mode, unnest(regexp_extract_all(content, pattern, 1)) AS "call"
        FROM sql_files, call_patterns
    )
    GROUP BY ALL
),
execution_calls AS (
    SELECT DISTINCT log_id, execution_id, time_ms,
           unnest(regexp_extract_all(description, pattern, 1)) AS udf
    FROM executions, call_patterns WHERE mode = 'short'
),
usage_lines AS (
    SELECT path, mode, regexp_replace(split_part(path, '/', -1), '\.[^.]*$', '') AS stem,
           sum(occurrences)::BIGINT AS total,
           stem || '|' || total || '|' || string_agg("call" || ':' || occurrences, '|' ORDER BY "call")
               AS usage_line
    FROM script_calls GROUP BY path, mode
),
repaired AS (
    SELECT path, regexp_replace(content, '(?ms)^\|.*', '') AS content,
           regexp_extract(rule_files.content, '(?ms)^\|.*') AS tail
    FROM rule_files
),
files AS (
    SELECT *, split_part(path, '/', -1) AS file_name,
           array_to_string(string_split(path, '/')[1:2], '/') AS run,
           CASE WHEN source = 'report' AND ends_with(path, '.csv')
                THEN regexp_extract(split_part(path, '/', -2), '^(stage|task|elapse)') END AS report,
           regexp_replace(path, '(?s)^.*execId\d*-([A-Za-z0-9]*).*$', '\1') AS label,
           list_transform(
               list_filter(regexp_split_to_array(content, '\r?\n'), lambda text: text != ''),
               lambda text: list_transform(
                   regexp_extract_all('|' || text, '\|((?:[^|"]|"[^"]*"?)*)', 1),
                   lambda cell: nullif(regexp_replace(cell, '(?s)^"(.*)"$', '\1'), '')
               )
           ) AS grid
    FROM (
        SELECT 'report' AS source, path, content FROM report_files
        UNION ALL SELECT 'rule', path, content FROM repaired
    )
),
csv_rows AS (
    SELECT source, path, run, report, label, grid[1] AS header,
           unnest(grid[2:]) AS cells, generate_subscripts(grid[2:], 1) AS row_no
    FROM files
)
