-- uses: prospectus_tokens
SELECT token, count(*) AS occurrences, count(DISTINCT file_name) AS n_files FROM prospectus_tokens GROUP BY token
