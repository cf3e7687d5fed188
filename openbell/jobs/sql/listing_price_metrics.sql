-- uses: listing_price_windows
WITH closes AS (
    SELECT listing_id,
           arg_min(close_price, day_offset) FILTER (day_offset >= 0) AS day_close,
           arg_min(close_price, day_offset) FILTER (day_offset >= 7) AS week_close,
           arg_min(close_price, day_offset) FILTER (day_offset >= 30) AS month_close
    FROM listing_price_windows
    GROUP BY listing_id
)
SELECT d.listing_id, ticker, ipo_date,
       day_close AS first_day_close,
       if(offer_price > 0, (day_close - offer_price) / offer_price, NULL) AS underpricing,
       (week_close - day_close) / nullif(day_close, 0) AS first_week_return,
       (month_close - day_close) / nullif(day_close, 0) AS first_month_return,
       CASE WHEN c.listing_id IS NULL THEN 'no_data' WHEN day_close IS NULL THEN 'no_ipo_date_close' ELSE 'ok' END
           AS status
FROM tidy_deals d
LEFT JOIN closes c ON c.listing_id = d.listing_id
WHERE ipo_date IS NOT NULL AND offer_price IS NOT NULL
