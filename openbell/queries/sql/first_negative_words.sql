-- uses: prospectus_tokens, dictionary_categories
WITH hits AS (
    SELECT file_name, list(word ORDER BY place) AS words
    FROM prospectus_tokens
    JOIN dictionary_categories ON word = upper(token) AND category = 'lm_negative'
    GROUP BY file_name
)
SELECT file_name, coalesce(words[:15], []) AS first_matches, coalesce(len(words), 0) AS n_matches
FROM prospectus_files
LEFT JOIN hits USING (file_name)
