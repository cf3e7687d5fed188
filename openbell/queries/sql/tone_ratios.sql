-- uses: prospectus_tokens, dictionary_categories
WITH sizes AS (
    SELECT file_name, count(token) AS word_count
    FROM prospectus_files
    LEFT JOIN prospectus_tokens USING (file_name)
    GROUP BY file_name
),
hits AS (
    PIVOT (SELECT file_name, category FROM prospectus_tokens JOIN dictionary_categories ON word = upper(token))
    ON category IN ('lm_negative', 'lm_positive', 'lm_uncertainty', 'lm_litigious', 'lm_constraining',
                    'lm_modal_strong', 'lm_modal_weak')
    USING count(*)
)
SELECT file_name, word_count, coalesce(COLUMNS('lm_.*'), 0) / nullif(word_count, 0) AS '\0_ratio'
FROM sizes
LEFT JOIN hits USING (file_name)
