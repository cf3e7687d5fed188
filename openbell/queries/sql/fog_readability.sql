-- uses: prospectus_tokens
WITH words AS (
    SELECT file_name, count(*) AS total,
           count(*) FILTER (len(regexp_extract_all(stem, '[aeiouy]+')) - suffix(stem, 'e')::INT >= 3) AS hard
    FROM (SELECT file_name, regexp_replace(token, '(ing|ed|es|ly)$', '') AS stem FROM prospectus_tokens)
    GROUP BY file_name
)
SELECT file_name,
       coalesce(total, 0) AS n_words,
       len([piece FOR piece IN regexp_split_to_array(body, '[.!?]+') IF regexp_matches(piece, '[^\s\p{Z}]')])
           AS n_sentences,
       coalesce(hard, 0) AS n_complex,
       round(0.4 * (total / n_sentences + 100 * hard / total), 4) AS gunning_fog
FROM prospectus_files
LEFT JOIN words USING (file_name)
