-- Box statistics per sector of the clipped return and of negative tone.
-- uses: feature_values
WITH points AS (
    SELECT feature, sector, x,
           quantile_cont(x, 0.25) OVER box AS q1, median(x) OVER box AS median_value,
           quantile_cont(x, 0.75) OVER box AS q3,
           x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM feature_values
    JOIN clean_listings USING (listing_id)
    WHERE feature IN ('winsorized_underpricing', 'lm_negative_ratio')
    WINDOW box AS (PARTITION BY feature, sector)
)
SELECT feature, sector, count(*) AS n_listings, q1, median_value, q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers,
       (row_number() OVER (PARTITION BY feature ORDER BY round(median_value, 9), sector))::INT AS median_rank
FROM points
GROUP BY feature, sector, q1, median_value, q3
