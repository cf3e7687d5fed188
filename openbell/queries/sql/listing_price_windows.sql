-- uses: tidy_deals, stream_latest_closes
SELECT listing_id, ticker, ipo_date, trade_date, (trade_date - ipo_date)::INT AS day_offset, close_price
FROM tidy_deals
JOIN stream_latest_closes USING (ticker)
WHERE offer_price IS NOT NULL AND trade_date - ipo_date BETWEEN -3 AND 44
