-- uses: clean_listings, market_features_at_listing, hot_market_flags
SELECT panel, listing_id, x, underpricing, if(hot_market_dummy = 1, 'Hot', 'Cold') AS market
FROM (SELECT 'offer_size' AS panel, listing_id, log10(offer_size_m) AS x FROM clean_listings WHERE offer_size_m > 0
      UNION ALL
      SELECT 'volatility', listing_id, vix_at_pricing FROM market_features_at_listing WHERE vix_at_pricing IS NOT NULL)
JOIN clean_listings USING (listing_id)
JOIN hot_market_flags USING (listing_id)
