-- uses: clean_listings
WITH counted AS (
    SELECT listing_id, ipo_date, count(*) OVER (ORDER BY ipo_date RANGE INTERVAL 90 DAYS PRECEDING) AS trailing_count
    FROM clean_listings
),
sorted AS (SELECT list(trailing_count ORDER BY trailing_count) AS v, 2 * (count(*) - 1) AS steps FROM counted)
SELECT *, (trailing_count >= threshold)::INT AS hot_market_dummy
FROM (SELECT *, (SELECT v[steps // 3 + 1] + (v[(steps + 2) // 3 + 1] - v[steps // 3 + 1]) * (steps % 3 / 3)
                 FROM sorted) AS threshold
      FROM counted)
