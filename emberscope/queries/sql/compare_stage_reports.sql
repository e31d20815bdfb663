WITH totals AS (
    SELECT run, path, cells[1] AS name, sum(try_cast(
        regexp_extract(cells[2], '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS DECIMAL(30, 6)
    )) AS value
    FROM csv_rows WHERE report = 'stage' GROUP BY ALL
)
SELECT f.run, n.name, f.path, label, value
FROM files f
JOIN (SELECT DISTINCT run, name FROM totals) n ON n.run = f.run
LEFT JOIN totals t ON t.path = f.path AND t.name IS NOT DISTINCT FROM n.name
WHERE report = 'stage'
