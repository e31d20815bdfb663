-- A byte goes if it lies in a 50-byte string that a smaller doc_id also has.
-- Texts are spelled in hexadecimal, two digits to a byte.
WITH spelled AS (
    SELECT doc_id, unnest(range(strlen(text))) AS place,
        unnest(regexp_extract_all(hex(text), '..')) AS byte
    FROM documents
), placed AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM spelled
), judged AS (
    SELECT doc_id, place, byte,
        strlen(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats
    FROM placed
), covered AS (
    SELECT doc_id, place, byte,
        bool_or(repeats) OVER (own ROWS 49 PRECEDING) AS removed,
        bool_or(repeats) OVER (own ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
