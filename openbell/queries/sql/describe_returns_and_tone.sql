-- uses: feature_values
SELECT column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, max(x) AS max_value
FROM unnest(['underpricing', 'winsorized_underpricing', 'lm_negative_ratio', 'lm_positive_ratio',
             'lm_uncertainty_ratio', 'lm_litigious_ratio']) AS described(column_name)
LEFT JOIN feature_values ON feature = column_name
GROUP BY column_name
