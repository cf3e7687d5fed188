-- uses: merge_master_listings, classify_sectors
WITH filled AS (
    SELECT m.* REPLACE (s.sector AS sector,
                        coalesce(lead_underwriter, 'Unknown') AS lead_underwriter,
                        coalesce(shares_offered, median(shares_offered) OVER ()) AS shares_offered,
                        coalesce(offer_size_m, median(offer_size_m) OVER ()) AS offer_size_m),
           least(greatest(underpricing, quantile_cont(underpricing, 0.01) OVER ()),
                 quantile_cont(underpricing, 0.99) OVER ()) AS winsorized_underpricing
    FROM merge_master_listings m
    JOIN classify_sectors s USING (listing_id)
    WHERE ipo_date IS NOT NULL AND offer_price IS NOT NULL AND first_day_close IS NOT NULL
)
SELECT *,
       avg(winsorized_underpricing) OVER (PARTITION BY lead_underwriter) AS lead_underwriter_encoded,
       avg(winsorized_underpricing) OVER (PARTITION BY sector) AS sector_encoded,
       if(industry IS NULL, avg(winsorized_underpricing) OVER (),
          avg(winsorized_underpricing) OVER (PARTITION BY industry)) AS industry_encoded
FROM filled
