-- uses: scatter_axes
WITH binned AS (
    SELECT *, CASE
        WHEN low - amount > 1e-9 THEN -1
        WHEN amount - high > 1e-9 THEN 60
        WHEN high - low < 1e-9 THEN 0
        ELSE least(greatest(floor((amount - low) / ((high - low) / 60) + 1e-9), 0), 59)
    END::INT AS bin_no
    FROM scatter_axes
)
SELECT
    panel,
    market,
    x.bin_no AS x_bin,
    y.bin_no AS y_bin,
    count(*) AS n_points,
    count(*) / sum(count(*)) OVER (PARTITION BY panel, market) AS share,
    if(abs(avg(x.amount)) < 1e-9, 0, avg(x.amount)) AS x_mean,
    if(abs(avg(y.amount)) < 1e-9, 0, avg(y.amount)) AS y_mean
FROM binned x JOIN binned y USING (panel, market, listing_id)
WHERE x.axis = 'x' AND y.axis = 'y'
GROUP BY panel, market, x_bin, y_bin
