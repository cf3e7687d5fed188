-- The full text of each cleaned listing that has one.
-- uses: clean_listings
SELECT listing_id, sector, ipo_date, body
FROM clean_listings
JOIN prospectus_files ON file_name = ticker || '_' || ipo_date || '.txt'
