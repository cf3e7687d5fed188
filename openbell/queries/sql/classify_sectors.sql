-- uses: tidy_deals
WITH matches AS (
    SELECT d.listing_id, r.*
    FROM tidy_deals d
    JOIN sector_rules r ON r.layer = 'ticker' AND r.match_text = lower(d.ticker)
    UNION ALL
    -- This engine's word boundaries and spaces are ASCII, so other letters and spaces get ASCII stand-ins.
    SELECT d.listing_id, r.*
    FROM (SELECT listing_id,
                 company_name.regexp_replace('\p{Z}', ' ', 'g').regexp_replace('[^\P{L}A-Za-z]', '_', 'g') AS spelled
          FROM tidy_deals) d
    JOIN (FROM sector_rules WHERE layer <> 'ticker') r ON regexp_matches(d.spelled, r.match_text, 'i')
),
winners AS (FROM matches QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY layer <> 'ticker', rule_id) = 1)
SELECT listing_id, ticker,
       CASE WHEN d.sector NOT IN ('Unknown', 'Other/Diversified', 'nan', 'None') THEN d.sector
            WHEN w.sector NOT IN ('Unknown', 'Other/Diversified') THEN w.sector
            ELSE 'Industrials' END AS sector,
       CASE WHEN d.sector NOT IN ('Unknown', 'Other/Diversified', 'nan', 'None') THEN 'label'
            ELSE coalesce(w.layer, 'default') END AS decided_by
FROM tidy_deals d
LEFT JOIN winners w USING (listing_id)
