-- uses: clean_listings
SELECT date_trunc('month', ipo_date)::DATE AS month_start, count(*) AS n_listings, median(underpricing) AS median_return
FROM clean_listings
GROUP BY ALL
