-- uses: listing_price_metrics
SELECT listing_id, p.ticker, p.underpricing AS price_return, d.underpricing AS calendar_return,
       coalesce(price_return, calendar_return) AS best_return,
       if(abs(price_return - calendar_return) < 1e-9, 0, price_return - calendar_return) AS gap,
       CASE WHEN price_return IS NOT NULL THEN 'prices' WHEN calendar_return IS NOT NULL THEN 'calendar' ELSE 'none' END
           AS return_source
FROM listing_price_metrics p
JOIN tidy_deals d USING (listing_id)
