-- uses: tidy_deals
SELECT ipo_date, count(*) AS n_listings,
       (sum(count(*)) OVER (ORDER BY ipo_date RANGE INTERVAL 90 DAYS PRECEDING))::BIGINT AS trailing_count
FROM tidy_deals
WHERE ipo_date IS NOT NULL
GROUP BY ipo_date
