-- Spells out each document's past vector in full, which only small inputs allow.
-- uses: tfidf_weights
WITH peers AS (
    SELECT d.listing_id, p.listing_id AS peer
    FROM corpus_documents d
    JOIN corpus_documents p ON p.sector = d.sector AND p.ipo_date < d.ipo_date
),
past AS (
    SELECT p.listing_id, term, sum(weight) AS total
    FROM peers p
    JOIN tfidf_weights w ON w.listing_id = p.peer
    GROUP BY ALL
),
cosines AS (
    SELECT listing_id, sum(weight * total) / sqrt(sum(total * total)) AS cosine
    FROM past
    LEFT JOIN tfidf_weights USING (listing_id, term)
    GROUP BY listing_id
)
SELECT listing_id, sector, ipo_date, coalesce(n, 0) AS earlier_docs,
       CASE WHEN n IS NULL THEN NULL WHEN 1 - cosine < 1e-12 THEN 0 ELSE coalesce(1 - cosine, 1) END AS past_uniqueness
FROM corpus_documents
LEFT JOIN (SELECT listing_id, count(*) AS n FROM peers GROUP BY listing_id) USING (listing_id)
LEFT JOIN cosines USING (listing_id)
