-- uses: listing_price_windows, build_market_series
WITH closes AS (FROM listing_price_windows LEFT JOIN build_market_series USING (trade_date) WHERE day_offset >= 0),
firsts AS (FROM closes QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY day_offset) = 1),
returns AS (
    SELECT c.day_offset,
           c.close_price / nullif(f.close_price, 0) - c.nasdaq_close / nullif(f.nasdaq_close, 0) AS excess
    FROM closes c
    JOIN firsts f USING (listing_id)
)
SELECT day_offset, count(*) AS n_listings, quantile_cont(excess, 0.25) AS q25, median(excess) AS median_excess_return,
       quantile_cont(excess, 0.75) AS q75
FROM returns
WHERE excess IS NOT NULL
GROUP BY day_offset
