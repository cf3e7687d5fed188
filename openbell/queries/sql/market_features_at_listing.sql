-- uses: clean_listings, market_rolling_stats
SELECT listing_id, ipo_date, trade_date AS market_date, vix_close AS vix_at_pricing, nasdaq_30d_return,
       nasdaq_30d_volatility
FROM clean_listings
ASOF LEFT JOIN market_rolling_stats ON ipo_date >= trade_date
