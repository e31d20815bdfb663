-- Every stretch of every document is compared with every benchmark window of its length.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT DISTINCT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS width, unnest([
        array_to_string(words[n + 1 : n + 13], ' ') FOR n IN range(greatest(len(words) - 12, 1))
    ]) AS stretch
    FROM worded
    WHERE item_id IS NOT NULL AND len(words) > 0
), stretches AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start, unnest([
        array_to_string(words[n + 1 : n + width], ' ') FOR n IN range(len(words) - width + 1)
    ]) AS stretch
    FROM worded, (SELECT DISTINCT width FROM windows)
    WHERE item_id IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
        FROM stretches JOIN windows USING (width, stretch)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
