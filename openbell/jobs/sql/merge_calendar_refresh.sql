-- uses: tidy_deals, build_listing_calendar
WITH fresh AS (
    SELECT c.* REPLACE (upper(c.ticker) AS ticker)
    FROM build_listing_calendar c
    WHERE ipo_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(c.ticker), ipo_date ORDER BY c.ticker) = 1
),
stored_rows AS (SELECT * EXCLUDE (underpricing, first_day_close) FROM tidy_deals),
merged AS (
    SELECT s.listing_id, ticker,
           coalesce(f.company_name, s.company_name) AS company_name,
           ipo_date, s.filing_date,
           coalesce(f.offer_price, s.offer_price) AS offer_price,
           coalesce(f.shares_offered, s.shares_offered) AS shares_offered,
           coalesce(f.offer_size_m, s.offer_size_m) AS offer_size_m,
           coalesce(f.first_day_return_pct, s.first_day_return_pct) AS first_day_return_pct,
           coalesce(f.exchange_name, s.exchange_name) AS exchange_name,
           coalesce(f.lead_underwriter, s.lead_underwriter) AS lead_underwriter,
           coalesce(f.sector, s.sector) AS sector,
           coalesce(f.industry, s.industry) AS industry,
           coalesce(f.scrape_year, s.scrape_year) AS scrape_year
    FROM stored_rows s
    FULL JOIN fresh f USING (ticker, ipo_date)
)
SELECT m.*,
       CASE WHEN m.listing_id IS NULL THEN 'inserted' WHEN m IS DISTINCT FROM s THEN 'updated' ELSE 'unchanged' END
           AS change
FROM merged m
LEFT JOIN stored_rows s ON s.listing_id = m.listing_id
