-- uses: build_feature_table
SELECT count(*) AS n_listings, count(DISTINCT sector) AS n_sectors,
       min(ipo_year) AS first_year, max(ipo_year) AS last_year,
       count(lm_negative_ratio) AS n_with_text, count(rf_lm_negative_ratio) AS n_with_risk,
       count(gunning_fog) AS n_with_fog,
       n_with_text / nullif(n_listings, 0) AS text_share, n_with_risk / nullif(n_listings, 0) AS risk_share,
       n_with_fog / nullif(n_listings, 0) AS fog_share,
       count(*) FILTER (sector IS NULL OR sector IN ('Unknown', 'Other/Diversified')) AS n_placeholder_sector,
       n_placeholder_sector = 0 AS passed
FROM build_feature_table
