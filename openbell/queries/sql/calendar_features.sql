-- uses: clean_listings
SELECT listing_id, ipo_date, year(ipo_date)::INT AS ipo_year, quarter(ipo_date)::INT AS ipo_quarter,
       month(ipo_date)::INT AS ipo_month, (isodow(ipo_date) - 1)::INT AS ipo_dayofweek,
       (month(ipo_date) IN (3, 6, 9, 12))::INT AS is_quarter_end_month,
       (ipo_date - filing_date)::INT AS days_from_filing_to_pricing
FROM clean_listings
