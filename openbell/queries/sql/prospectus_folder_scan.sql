-- uses: tidy_deals
WITH named AS (
    SELECT regexp_extract(file_name, '(?s)^(.+)_(\d{4}-\d\d-\d\d)(|_risk_factors|_mda)\.txt$',
                          ['ticker', 'day', 'section']) AS part,
           length(body) AS chars
    FROM prospectus_files
),
stock AS (
    SELECT part.ticker AS ticker, try_cast(part.day AS DATE) AS ipo_date,
           max(chars) FILTER (part.section = '') AS full_chars,
           max(chars) FILTER (part.section = '_risk_factors') AS risk_chars,
           max(chars) FILTER (part.section = '_mda') AS mda_chars
    FROM named
    GROUP BY ALL
)
SELECT s.*, d.listing_id IS NOT NULL AS listed
FROM stock s
LEFT JOIN tidy_deals d USING (ticker, ipo_date)
WHERE s.ipo_date IS NOT NULL
