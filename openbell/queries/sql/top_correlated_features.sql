-- uses: column_correlations
WITH strongest AS (
    SELECT feature_a AS feature,
           (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, feature_a))::INT AS place
    FROM column_correlations
    WHERE feature_b = 'underpricing' AND feature_a <> 'underpricing' AND correlation IS NOT NULL
    QUALIFY place <= 20
    UNION ALL
    SELECT 'underpricing', 0
)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.place AS rank_a, b.place AS rank_b, correlation
FROM (SELECT s AS a, unnest((SELECT list(t) FROM strongest t)) AS b FROM strongest s)
LEFT JOIN column_correlations c ON c.feature_a = a.feature AND c.feature_b = b.feature
