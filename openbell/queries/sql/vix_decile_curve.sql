-- uses: decile_curves
SELECT bin_no, n_listings, x_mean, median_return FROM decile_curves WHERE feature = 'vix_at_pricing'
