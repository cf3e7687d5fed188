WITH deals AS (
    SELECT
        listing_id,
        ipo_date,
        filing_date,
        upper(nullif(regexp_replace(ticker, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g'), '')) AS symbol,
        regexp_replace(sector, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') AS sector_label,
        if(isfinite(offer_price), offer_price, NULL) AS price,
        if(isfinite(first_day_return_pct), first_day_return_pct, NULL) AS quoted_return
    FROM listings
),
bars AS (
    SELECT
        upper(nullif(regexp_replace(ticker, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g'), '')) AS symbol,
        if(isfinite(close_price), close_price, NULL) AS closing,
        if(isfinite(low_price), low_price, NULL) AS lowest,
        if(isfinite(high_price), high_price, NULL) AS highest
    FROM price_bars
),
of_listings AS (
    SELECT
        count(*) AS n_rows,
        count(*) FILTER (symbol IS NULL) AS missing_ticker,
        count(*) FILTER (ipo_date IS NULL) AS missing_date,
        count(*) FILTER (price IS NULL) AS missing_price,
        count(*) FILTER (quoted_return IS NULL) AS missing_return,
        count(*) FILTER (price <= 0) AS bad_price,
        count(*) FILTER (quoted_return <= -100) AS total_loss,
        count(*) FILTER (filing_date > ipo_date) AS filed_late,
        count(*) FILTER (sector_label IN ('Unknown', 'Other/Diversified', 'nan', 'None')) AS placeholder_sector,
        count(*) FILTER (symbol IS NOT NULL AND ipo_date IS NOT NULL AND first_id < listing_id) AS repeated_deal
    FROM (SELECT *, min(listing_id) OVER (PARTITION BY symbol, ipo_date) AS first_id FROM deals)
),
of_bars AS (
    SELECT
        count(*) AS n_rows,
        count(*) FILTER (closing IS NULL) AS missing_close,
        count(*) FILTER (closing < lowest OR closing > highest) AS close_outside_range,
        count(*) FILTER (symbol IS NOT NULL AND is_listed IS NULL) AS unlisted_ticker
    FROM bars LEFT JOIN (SELECT DISTINCT symbol, true AS is_listed FROM deals) USING (symbol)
)
SELECT table_name, rule, n_rows, violations, violations = 0 AS passed
FROM (
    SELECT 'listings' AS table_name, * FROM of_listings UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE n_rows)))
    UNION ALL
    SELECT 'price_bars', * FROM of_bars UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE n_rows)))
)
