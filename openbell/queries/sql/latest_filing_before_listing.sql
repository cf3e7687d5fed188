-- uses: tidy_deals, ticker_issuer_lookup, filing_index_entries
SELECT d.listing_id, d.ticker, d.ipo_date, i.cik, e.form_type, e.filing_date, e.accession_number, e.primary_doc,
       'https://filings.example/data/' || i.cik::BIGINT || '/' || replace(e.accession_number, '-', '') || '/'
           || e.primary_doc AS url
FROM tidy_deals d
LEFT JOIN ticker_issuer_lookup i ON i.ticker = d.ticker
LEFT JOIN filing_index_entries e
       ON e.cik = i.cik AND e.filing_date < d.ipo_date AND e.form_type IN ('S-1', 'S-1/A', 'F-1', 'F-1/A')
WHERE d.ipo_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.listing_id ORDER BY e.filing_date DESC, e.entry_no) = 1
