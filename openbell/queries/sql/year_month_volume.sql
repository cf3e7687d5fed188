-- uses: clean_listings
PIVOT (SELECT year(ipo_date)::INT AS ipo_year, 'n_' || lower(strftime(ipo_date, '%b')) AS cell FROM clean_listings)
ON cell IN ('n_jan', 'n_feb', 'n_mar', 'n_apr', 'n_may', 'n_jun', 'n_jul', 'n_aug', 'n_sep', 'n_oct', 'n_nov', 'n_dec')
USING count(*)
