-- uses: build_feature_table
FROM (SELECT listing_id, if(hot_market_dummy = 1, 'Hot', 'Cold') AS market, underpricing, lm_negative_ratio,
             log_offer_size, vix_at_pricing, prospectus_uniqueness, nasdaq_30d_return
      FROM build_feature_table)
WHERE COLUMNS(*) IS NOT NULL
