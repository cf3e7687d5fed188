-- uses: deal_features
WITH tiers AS (
    SELECT if(top_tier_underwriter = 1, 'top', 'other') AS tier, list(underpricing) AS returns,
           stddev_samp(underpricing) * pow(count(*), -0.2) AS h,
           min(underpricing) - 2 * h AS lo, max(underpricing) + 2 * h AS hi,
           quantile_cont(underpricing, [0.25, 0.5, 0.75]) AS quartiles
    FROM clean_listings
    JOIN deal_features USING (listing_id)
    GROUP BY tier
    HAVING count(DISTINCT underpricing) > 1
),
curves AS (
    SELECT *, lo + (hi - lo) * point_no / 99 AS x,
           list_avg([exp(-pow((x - v) / h, 2) / 2) FOR v IN returns]) / (h * sqrt(2 * pi())) AS density
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM tiers)
)
SELECT tier, point_no, x, if(density < 1e-12, 0, density) AS density, len(returns) AS n_listings,
       quartiles[1] AS q1, quartiles[2] AS median_return, quartiles[3] AS q3
FROM curves
