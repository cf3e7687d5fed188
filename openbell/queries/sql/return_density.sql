-- uses: clean_listings
WITH sample AS (
    SELECT list(underpricing) AS returns, stddev_samp(underpricing) * pow(count(*), -0.2) AS h,
           quantile_cont(underpricing, 0.005) AS lo, quantile_cont(underpricing, 0.995) AS hi
    FROM clean_listings
    HAVING count(DISTINCT underpricing) > 1
),
curve AS (
    SELECT point_no, lo + (hi - lo) * point_no / 299 AS x,
           list_avg([exp(-pow((x - v) / h, 2) / 2) FOR v IN returns]) / (h * sqrt(2 * pi())) AS density
    FROM (SELECT *, unnest(range(300))::INT AS point_no FROM sample)
)
SELECT point_no, x, if(density < 1e-12, 0, density) AS density FROM curve
