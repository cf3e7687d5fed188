-- A value lies between two quantiles exactly if the positions of its ties reach in between theirs.
-- uses: clean_listings
WITH panels AS (
    SELECT 'full' AS panel, 80 AS bins, underpricing AS x FROM clean_listings
    UNION ALL
    SELECT 'trimmed', 60, underpricing
    FROM clean_listings
    QUALIFY 100 * (count(*) OVER (ORDER BY underpricing) - 1) >= count(*) OVER () - 1
        AND 100 * (rank() OVER (ORDER BY underpricing) - 1) <= 99 * (count(*) OVER () - 1)
),
spans AS (
    SELECT panel, bins, count(*) AS total, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           if(min(x) = max(x), 1, max(x) - min(x)) / bins AS width
    FROM panels
    GROUP BY panel, bins
),
counts AS (
    SELECT panel, least(floor((x - lo) / width + 1e-9), bins - 1)::INT AS bin_no, count(*) AS n
    FROM panels
    JOIN spans USING (panel, bins)
    GROUP BY ALL
)
SELECT panel, bin_no, lo + bin_no * width AS bin_low, lo + (bin_no + 1) * width AS bin_high,
       coalesce(n, 0) AS n_listings, n_listings / width / total AS density
FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM spans)
LEFT JOIN counts USING (panel, bin_no)
