-- uses: decile_curves
WITH curves AS MATERIALIZED (FROM decile_curves)
SELECT * EXCLUDE (feature, spearman_rho) FROM curves WHERE feature = 'gunning_fog'
