WITH strings AS (
    SELECT doc_id, place, bytes[place:place + 49] AS passage
    FROM (
        SELECT doc_id, bytes, unnest(range(1, octet_length(bytes) + 1)) AS place
        FROM (SELECT doc_id, encode(text) AS bytes FROM documents)
    )
),
judged AS (
    SELECT
        doc_id,
        place,
        hex(passage[1:1]) AS digits,
        octet_length(passage) = 50 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM strings
),
covered AS (
    SELECT *, count_if(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS is_removed
    FROM judged
),
runs AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS starts_span
    FROM covered
)
SELECT
    doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (starts_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
