-- uses: gated_text_features
SELECT listing_id, full_text_path, g.lm_negative_ratio AS stored_ratio, t.lm_negative_ratio AS recomputed_ratio,
       t.word_count, coalesce(abs(stored_ratio - recomputed_ratio) < 0.00001, false) AS agrees
FROM gated_text_features g
JOIN clean_listings USING (listing_id)
LEFT JOIN tone_ratios t ON t.file_name = full_text_path
WHERE g.lm_negative_ratio IS NOT NULL
