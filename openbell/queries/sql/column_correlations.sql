-- The correlation of every two numeric columns, over the listings that have both.
-- uses: feature_values
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_pairs,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM feature_values a
JOIN feature_values b USING (listing_id)
GROUP BY ALL
