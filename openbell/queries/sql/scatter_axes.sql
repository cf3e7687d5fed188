-- uses: listing_scatter_points
SELECT
    *,
    quantile_cont(amount, 0.01) OVER (PARTITION BY panel, axis) AS low,
    quantile_cont(amount, 0.99) OVER (PARTITION BY panel, axis) AS high
FROM (SELECT *, underpricing AS y FROM listing_scatter_points) UNPIVOT (amount FOR axis IN (x, y))
