-- uses: build_text_feature_table
WITH points AS (
    UNPIVOT (SELECT underpricing, risk_factors_word_count::DOUBLE AS risk_factors_word_count, lm_negative_ratio,
                    lm_uncertainty_ratio, round(prospectus_uniqueness, 9) AS prospectus_uniqueness
             FROM build_text_feature_table JOIN clean_listings USING (listing_id))
    ON COLUMNS(* EXCLUDE (underpricing)) INTO NAME feature VALUE x
),
cuts AS (
    SELECT feature,
           list_sort(list_distinct([v[s // 20 + 1] + (v[(s + 19) // 20 + 1] - v[s // 20 + 1]) * (s % 20 / 20)
                                    FOR s IN [k * (len(v) - 1) FOR k IN range(21)]])) AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS v FROM points GROUP BY feature)
),
binned AS (
    SELECT *, greatest(len([e FOR e IN edges IF e < x]), 1)::INT AS bin_no,
           edges[bin_no] AS bin_low, coalesce(edges[bin_no + 1], bin_low) AS bin_high
    FROM points
    JOIN cuts USING (feature)
)
SELECT feature, bin_no, bin_low, bin_high, (bin_low + bin_high) / 2 AS x_mid, count(*) AS n_listings,
       median(underpricing) AS median_return
FROM binned
GROUP BY ALL
