-- uses: listing_price_metrics
SELECT * FROM listing_price_metrics
