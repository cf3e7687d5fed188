-- uses: tfidf_weights
WITH docs AS (SELECT listing_id, sector, count(*) OVER (PARTITION BY sector) AS sector_docs FROM corpus_documents),
entries AS (FROM tfidf_weights JOIN docs USING (listing_id)),
means AS (SELECT sector, term, sum(weight / sector_docs) AS mean FROM entries GROUP BY ALL),
lengths AS (SELECT sector, sqrt(sum(mean * mean)) AS mean_length FROM means GROUP BY sector),
products AS (SELECT listing_id, sum(weight * mean) AS dot FROM entries JOIN means USING (sector, term) GROUP BY ALL)
SELECT listing_id, sector, sector_docs,
       if(sector_docs = 1 OR 1 - dot / mean_length < 1e-12, 0, coalesce(1 - dot / mean_length, 1))
           AS prospectus_uniqueness
FROM docs
LEFT JOIN lengths USING (sector)
LEFT JOIN products USING (listing_id)
