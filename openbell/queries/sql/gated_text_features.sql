-- uses: tone_ratios, fog_readability, sector_uniqueness
WITH long_files AS (SELECT file_name FROM prospectus_files WHERE length(body) > 500),
tone AS (FROM tone_ratios SEMI JOIN long_files USING (file_name) WHERE word_count >= 100),
fog AS (FROM fog_readability SEMI JOIN long_files USING (file_name))
SELECT l.listing_id, whole.* EXCLUDE (file_name), risk.* EXCLUDE (rf_file_name), fog.gunning_fog,
       u.prospectus_uniqueness
FROM clean_listings l
LEFT JOIN tone whole ON whole.file_name = l.full_text_path
LEFT JOIN (SELECT COLUMNS('.*') AS 'rf_\0' FROM tone) risk ON risk.rf_file_name = l.risk_factors_path
LEFT JOIN fog ON fog.file_name = l.mda_path
LEFT JOIN sector_uniqueness u ON u.listing_id = l.listing_id
