-- The earliest line of each deal, with tidy values, its return and its first close.
WITH trimmed AS (
    SELECT listing_id, ipo_date, filing_date, scrape_year,
           nullif(regexp_replace(COLUMNS('ticker|_name|underwriter|sector|industry'),
                                 '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'), ''),
           CASE WHEN isfinite(offer_price) THEN offer_price END AS offer_price,
           CASE WHEN isfinite(shares_offered) THEN shares_offered END AS shares_offered,
           CASE WHEN isfinite(offer_size_m) THEN offer_size_m END AS offer_size_m,
           CASE WHEN isfinite(first_day_return_pct) THEN first_day_return_pct END AS first_day_return_pct
    FROM listings
)
SELECT listing_id, upper(ticker) AS ticker, company_name, ipo_date, filing_date, offer_price, shares_offered,
       offer_size_m, first_day_return_pct, exchange_name, lead_underwriter, sector, industry, scrape_year,
       first_day_return_pct / 100 AS underpricing,
       offer_price * (1 + underpricing) AS first_day_close
FROM trimmed
WHERE ticker IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(ticker), ipo_date ORDER BY listing_id) = 1
