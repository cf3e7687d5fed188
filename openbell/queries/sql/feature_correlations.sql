-- uses: column_correlations
WITH chosen AS (
    SELECT ['underpricing', 'winsorized_underpricing', 'offer_price', 'vix_at_pricing', 'nasdaq_30d_return',
            'nasdaq_30d_volatility', 'hot_market_dummy', 'is_spac', 'ipo_year', 'lm_negative_ratio',
            'lm_positive_ratio', 'lm_uncertainty_ratio', 'lm_litigious_ratio', 'gunning_fog', 'prospectus_uniqueness',
            'word_count'] AS names
)
SELECT feature_a, feature_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM (SELECT feature_a, unnest(names) AS feature_b FROM (SELECT names, unnest(names) AS feature_a FROM chosen))
LEFT JOIN column_correlations USING (feature_a, feature_b)
