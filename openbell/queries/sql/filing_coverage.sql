-- uses: latest_filing_before_listing
SELECT year(ipo_date)::INT AS ipo_year, count(*) AS n_listings, count(cik) AS n_with_issuer,
       count(filing_date) AS n_with_filing,
       count(*) FILTER (url IN (SELECT url FROM filing_documents WHERE http_status = 200 AND html IS NOT NULL))
           AS n_downloaded
FROM latest_filing_before_listing
GROUP BY ipo_year
