-- uses: clean_listings
WITH scored AS (
    SELECT ipo_date < DATE '2024-01-01' AS trains,
           median(winsorized_underpricing) FILTER (ipo_date < DATE '2024-01-01') OVER () AS guess,
           if(trains, NULL, winsorized_underpricing) AS actual
    FROM clean_listings
)
SELECT count(*) FILTER (trains) AS n_train, count(actual) AS n_test, max(guess) AS predicted,
       avg(abs(actual - guess)) AS mae, sqrt(avg(pow(actual - guess, 2))) AS rmse,
       if(min(actual) < max(actual), 1 - rmse * rmse / var_pop(actual), NULL) AS r2
FROM scored
