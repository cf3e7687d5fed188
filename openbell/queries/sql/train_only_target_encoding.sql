-- uses: clean_listings
WITH known AS (
    SELECT *, if(ipo_date < DATE '2024-01-01', 'train', 'test') AS split,
           if(ipo_date < DATE '2024-01-01', winsorized_underpricing, NULL) AS y
    FROM clean_listings
)
SELECT listing_id, split,
       coalesce(avg(y) OVER (PARTITION BY lead_underwriter), avg(y) OVER ()) AS lead_underwriter_encoded,
       coalesce(avg(y) OVER (PARTITION BY sector), avg(y) OVER ()) AS sector_encoded,
       coalesce(avg(y) FILTER (industry IS NOT NULL) OVER (PARTITION BY industry), avg(y) OVER ()) AS industry_encoded
FROM known
