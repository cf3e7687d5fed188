-- uses: clean_listings
WITH sized AS (
    SELECT log10(offer_size_m) AS x, underpricing,
           min(log10(offer_size_m)) OVER () AS lo, (max(log10(offer_size_m)) OVER () - lo) / 15 AS width
    FROM clean_listings
    WHERE offer_size_m > 0
),
bins AS (SELECT DISTINCT lo, width, unnest(range(1, 16))::INT AS bin_no FROM sized WHERE width > 0)
SELECT bin_no, b.lo + if(bin_no = 1, -0.015, bin_no - 1) * b.width AS bin_low, b.lo + bin_no * b.width AS bin_high,
       (bin_low + bin_high) / 2 AS x_mid, count(x) AS n_listings, median(underpricing) AS median_return
FROM bins b
LEFT JOIN sized s ON bin_no = least(greatest(ceil((x - s.lo) / s.width - 1e-9), 1), 15)
GROUP BY bin_no, b.lo, b.width
