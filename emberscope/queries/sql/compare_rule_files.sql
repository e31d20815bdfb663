WITH series AS (
    SELECT run, path, regexp_replace(path, '(?s)^.*tag_([A-Za-z0-9]*).*$', '\1') AS label,
           regexp_extract(lower(file_name), '^(effectiverun|totaltime|totalrun)_--tag', 1) AS measure
    FROM files WHERE source = 'rule' AND measure != ''
),
totals AS (
    SELECT run, measure, path, cells[1] AS rule,
           sum(try_cast(regexp_extract(cells[2], '^\d{1,18}$') AS BIGINT))::BIGINT AS value
    FROM csv_rows JOIN series USING (run, path)
    WHERE source = 'rule' AND cells[1] IS NOT NULL GROUP BY ALL
)
SELECT run, measure, rule, path, label, value
FROM series
JOIN (SELECT DISTINCT run, measure, rule FROM totals) USING (run, measure)
LEFT JOIN totals USING (run, measure, path, rule)
