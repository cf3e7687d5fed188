-- uses: hot_market_flags
WITH largest AS (
    SELECT sector, count(*) FILTER (hot_market_dummy = 0) AS n_cold, count(*) FILTER (hot_market_dummy = 1) AS n_hot,
           median(winsorized_underpricing) FILTER (hot_market_dummy = 0) AS cold_median,
           median(winsorized_underpricing) FILTER (hot_market_dummy = 1) AS hot_median
    FROM clean_listings
    JOIN hot_market_flags USING (listing_id)
    GROUP BY sector
    ORDER BY count(*) DESC, sector
    LIMIT 8
)
SELECT *, (row_number() OVER (ORDER BY round(hot_median, 9) NULLS LAST, sector))::INT AS hot_rank FROM largest
