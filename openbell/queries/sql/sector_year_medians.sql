-- uses: clean_listings
WITH dated AS (SELECT sector, year(ipo_date)::INT AS ipo_year, winsorized_underpricing AS y FROM clean_listings)
SELECT sector, ipo_year, count(y) AS n_listings, median(y) AS median_return
FROM (SELECT DISTINCT sector, unnest((SELECT list(DISTINCT ipo_year) FROM dated)) AS ipo_year FROM dated)
LEFT JOIN dated USING (sector, ipo_year)
GROUP BY ALL
