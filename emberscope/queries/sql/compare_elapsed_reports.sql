SELECT run, path, row_number() OVER (PARTITION BY run ORDER BY path) AS column_no, label,
       try_cast(regexp_extract(grid[2][1], '^-?\d+$') AS BIGINT) AS elapse
FROM files WHERE report = 'elapse'
