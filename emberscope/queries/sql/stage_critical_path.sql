WITH RECURSIVE
nodes AS (
    SELECT log_id, execution_id, stage_id, sum(greatest(duration_ms, 0))::BIGINT AS weight
    FROM completions WHERE execution_id IS NOT NULL GROUP BY ALL
),
links AS (
    SELECT DISTINCT log_id, execution_id, stage_id, weight,
           try_cast(regexp_extract(id::VARCHAR, '^-?\d+$') AS BIGINT) AS parent_id
    FROM completions JOIN nodes USING (log_id, execution_id, stage_id),
         unnest(json_extract(j, '$."Stage Info"."Parent IDs"[*]')) AS parents(id)
),
chains AS (
    SELECT log_id, execution_id, stage_id, weight AS chain_ms, 1::BIGINT AS length FROM nodes
    UNION
    SELECT l.log_id, l.execution_id, l.stage_id, max(chain_ms + weight), length + 1
    FROM chains c JOIN links l USING (log_id, execution_id)
    WHERE l.parent_id = c.stage_id AND l.parent_id < l.stage_id
    GROUP BY ALL
)
SELECT *
FROM (SELECT log_id, execution_id, count(*) AS stages, sum(weight)::BIGINT AS total_ms
      FROM nodes GROUP BY ALL)
JOIN (SELECT log_id, execution_id, max(chain_ms) AS critical_ms, max(length) AS depth
      FROM chains GROUP BY ALL) USING (log_id, execution_id)
