-- uses: corpus_terms
SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS doc_count,
       ln((1 + (SELECT count(*) FROM corpus_documents)) / (1 + count(*))) + 1 AS idf
FROM corpus_terms
GROUP BY term
HAVING count(*) >= 2
ORDER BY total_count DESC, term
LIMIT 5000
