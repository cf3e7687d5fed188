-- uses: listing_price_metrics, listing_price_windows
WITH days AS (
    SELECT m.listing_id, d.trade_date, w.close_price,
           count(w.close_price) OVER (PARTITION BY m.listing_id ORDER BY d.trade_date) AS so_far,
           count(w.close_price) OVER (PARTITION BY m.listing_id) AS in_all,
           (SELECT count(DISTINCT b.close_price) > 1 FROM price_bars b
            WHERE b.ticker = m.ticker AND b.trade_date = d.trade_date AND isfinite(b.close_price)) AS revised
    FROM listing_price_metrics m
    JOIN (SELECT DISTINCT trade_date FROM index_closes) d ON d.trade_date BETWEEN m.ipo_date AND m.ipo_date + 44
    LEFT JOIN listing_price_windows w ON w.listing_id = m.listing_id AND w.trade_date = d.trade_date),
runs AS (SELECT *, count(*) FILTER (close_price IS NULL) OVER (PARTITION BY listing_id, so_far) AS unquoted FROM days)
SELECT listing_id, ticker, ipo_date, count(trade_date)::INT AS expected_days, count(close_price)::INT AS quoted_days,
       (count(*) FILTER (close_price = 0))::INT AS zero_days, (count(*) FILTER (revised))::INT AS revised_days,
       (max(if(so_far = 0, unquoted, 0)) FILTER (in_all > 0))::INT AS late_days,
       (max(if(so_far = in_all, unquoted, 0)) FILTER (in_all > 0))::INT AS stopped_days,
       (max(if(so_far IN (0, in_all), 0, unquoted)) FILTER (in_all > 0))::INT AS longest_gap
FROM listing_price_metrics LEFT JOIN runs USING (listing_id)
GROUP BY ALL
