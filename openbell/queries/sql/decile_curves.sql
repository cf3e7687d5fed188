-- The return across the deciles of each predictor, after cutting one or two twentieths off each end of the returns.
-- uses: feature_values
WITH kept AS (
    SELECT feature, x, underpricing AS y, if(feature LIKE 'lm%', 2, 1) AS cut
    FROM feature_values
    JOIN clean_listings USING (listing_id)
    WHERE feature IN ('lm_negative_ratio', 'lm_positive_ratio', 'lm_uncertainty_ratio', 'lm_litigious_ratio',
                      'vix_at_pricing', 'gunning_fog')
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY underpricing)
    QUALIFY 20 * (count(*) OVER rising - 1) >= cut * (count(*) OVER whole - 1)
        AND 20 * (rank() OVER rising - 1) <= (20 - cut) * (count(*) OVER whole - 1)
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY feature ORDER BY x) + count(*) OVER (PARTITION BY feature ORDER BY x) AS x_rank,
           rank() OVER (PARTITION BY feature ORDER BY y) + count(*) OVER (PARTITION BY feature ORDER BY y) AS y_rank
    FROM kept
),
cuts AS (
    SELECT feature, spearman_rho,
           list_distinct([v[s // 10 + 1] + (v[(s + 9) // 10 + 1] - v[s // 10 + 1]) * (s % 10 / 10)
                          FOR s IN [k * (len(v) - 1) FOR k IN range(11)]]) AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS v, nullif(corr(x_rank, y_rank), 'NaN'::DOUBLE) AS spearman_rho
          FROM ranked GROUP BY feature)
)
SELECT feature, greatest(len([e FOR e IN edges IF e < x]), 1)::INT AS bin_no, count(*) AS n_listings, avg(x) AS x_mean,
       quantile_cont(y, 0.25) AS q25, median(y) AS median_return, quantile_cont(y, 0.75) AS q75, spearman_rho
FROM kept
JOIN cuts USING (feature)
GROUP BY ALL
