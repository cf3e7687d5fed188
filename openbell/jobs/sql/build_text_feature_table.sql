-- uses: tone_ratios, fog_readability, sector_uniqueness
WITH risk_tone AS (SELECT file_name, word_count, COLUMNS('lm_.*') AS 'rf_\0' FROM tone_ratios)
SELECT l.listing_id, l.ticker,
       whole.* EXCLUDE (file_name, word_count),
       risk.* EXCLUDE (file_name, word_count),
       whole.word_count AS total_prospectus_word_count,
       if(whole.file_name IS NULL, NULL, coalesce(risk.word_count, 0)) AS risk_factors_word_count,
       if(whole.file_name IS NULL, NULL, coalesce(mda.n_words, 0)) AS mda_word_count,
       mda.gunning_fog AS fog_index_mda,
       u.prospectus_uniqueness
FROM clean_listings l
LEFT JOIN tone_ratios whole ON whole.file_name = l.ticker || '_' || l.ipo_date || '.txt'
LEFT JOIN risk_tone risk ON risk.file_name = left(whole.file_name, -4) || '_risk_factors.txt'
LEFT JOIN fog_readability mda ON mda.file_name = left(whole.file_name, -4) || '_mda.txt'
LEFT JOIN sector_uniqueness u ON u.listing_id = l.listing_id
