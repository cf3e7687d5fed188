-- uses: decile_curves
SELECT * FROM decile_curves WHERE feature LIKE 'lm%'
