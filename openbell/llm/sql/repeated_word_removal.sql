WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place, len(found) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM documents)
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS wording
    FROM words
),
judged AS (
    SELECT *, place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY wording) < doc_id AS is_repeat
    FROM windows
),
covered AS (
    SELECT *, count_if(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) > 0 AS is_removed
    FROM judged
)
SELECT
    doc_id,
    count(place) AS n_words,
    count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
