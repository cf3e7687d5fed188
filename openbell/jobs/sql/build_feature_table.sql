-- uses: calendar_features, market_features_at_listing, hot_market_flags, deal_features, gated_text_features
SELECT l.*,
       c.* EXCLUDE (listing_id, ipo_date),
       m.* EXCLUDE (listing_id, ipo_date, market_date),
       h.hot_market_dummy,
       d.* EXCLUDE (listing_id),
       t.* EXCLUDE (listing_id)
FROM clean_listings l
JOIN calendar_features c USING (listing_id)
JOIN market_features_at_listing m USING (listing_id)
JOIN hot_market_flags h USING (listing_id)
JOIN deal_features d USING (listing_id)
JOIN gated_text_features t USING (listing_id)
