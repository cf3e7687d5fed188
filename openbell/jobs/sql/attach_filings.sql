-- uses: latest_filing_before_listing, filing_sections
WITH judged AS (
    SELECT l.*, l.ticker || '_' || l.ipo_date || '.txt' AS path,
           CASE WHEN path IN (SELECT file_name FROM prospectus_files) THEN 'cached'
                WHEN l.cik IS NULL THEN 'cik_not_found'
                WHEN l.filing_date IS NULL THEN 'no_filing'
                WHEN l.url IN (SELECT url FROM filing_plain_text) THEN 'ok'
                ELSE 'download_error' END AS status
    FROM latest_filing_before_listing l
)
SELECT listing_id, ticker, ipo_date, status,
       if(status = 'cached', NULL, cik) AS cik,
       if(status = 'ok', filing_date, NULL) AS filing_date,
       if(status = 'ok', form_type, NULL) AS form_type,
       if(status IN ('ok', 'cached'), path, NULL) AS full_text_path,
       t.n_chars AS full_chars, length(s.risk_factors) AS risk_chars, length(s.mda) AS mda_chars
FROM judged j
LEFT JOIN filing_plain_text t ON t.url = if(status = 'ok', j.url, NULL)
LEFT JOIN filing_sections s ON s.url = t.url
