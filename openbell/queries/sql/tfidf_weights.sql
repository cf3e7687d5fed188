-- uses: tfidf_vocabulary
SELECT listing_id, term, term_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY listing_id)) AS weight
FROM (SELECT *, (1 + ln(term_count)) * idf AS raw FROM corpus_terms JOIN tfidf_vocabulary USING (term))
