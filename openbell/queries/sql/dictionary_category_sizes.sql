-- uses: dictionary_flags
SELECT category, count(*) FILTER (flagged) AS n_rows, count(DISTINCT word) FILTER (flagged) AS n_words,
       coalesce(list_sort(list_distinct(list(word) FILTER (flagged)))[:5], []) AS first_words
FROM unnest(['lm_negative', 'lm_positive', 'lm_uncertainty', 'lm_litigious', 'lm_constraining', 'lm_modal_strong',
             'lm_modal_weak']) AS categories(category)
LEFT JOIN dictionary_flags USING (category)
GROUP BY category
