SELECT *
FROM (
    SELECT "call", sum(occurrences)::BIGINT AS occurrences,
           (sum(sum(occurrences)) OVER ())::BIGINT AS total_calls
    FROM script_calls WHERE mode = 'full' GROUP BY "call"
)
WHERE 1000 * occurrences >= 3 * total_calls
