-- uses: deal_features, market_features_at_listing
SELECT listing_id, sector,
       coalesce(d.underwriter_rank, median(d.underwriter_rank) OVER (PARTITION BY sector),
                median(d.underwriter_rank) OVER ()) AS underwriter_rank,
       (d.underwriter_rank IS NULL)::INT AS underwriter_rank_imputed,
       coalesce(COLUMNS('vix_|nasdaq_'), median(COLUMNS('vix_|nasdaq_')) OVER ())
FROM clean_listings
JOIN deal_features d USING (listing_id)
JOIN market_features_at_listing USING (listing_id)
