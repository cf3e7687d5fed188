-- How often each document holds each word and each pair of neighbouring words.
-- uses: corpus_documents
WITH runs AS (
    SELECT listing_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT listing_id, regexp_extract_all(lower(body), '[\pL\pN_]+') AS found FROM corpus_documents)
),
words AS (FROM runs WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop_words))
SELECT listing_id, term, count(*) AS term_count
FROM (SELECT listing_id, word AS term FROM words
      UNION ALL
      SELECT listing_id, word || ' ' || lead(word) OVER (PARTITION BY listing_id ORDER BY place) FROM words)
WHERE term IS NOT NULL
GROUP BY ALL
