-- uses: clean_listings
SELECT sector, count(*) AS n_listings, (row_number() OVER (ORDER BY count(*) DESC, sector))::INT AS count_rank,
       list_position(['Healthcare', 'Technology', 'Financials', 'SPAC', 'Communication Services',
                      'Consumer Discretionary', 'Consumer Staples', 'Energy', 'Industrials', 'Materials',
                      'Real Estate'], sector) AS display_order
FROM clean_listings
GROUP BY sector
