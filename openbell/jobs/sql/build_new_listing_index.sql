-- uses: listing_price_windows, build_market_series
WITH listing_returns AS (
    SELECT
        trade_date,
        lag(trade_date) OVER in_turn AS previous_date,
        (close_price - lag(close_price) OVER in_turn) / lag(close_price) OVER in_turn AS gain
    FROM listing_price_windows
    WHERE day_offset >= 0 AND close_price > 0
    WINDOW in_turn AS (PARTITION BY listing_id ORDER BY trade_date)
    QUALIFY previous_date IS NOT NULL
),
levels AS (
    SELECT
        r.trade_date,
        count(*) AS n_listings,
        avg(gain) AS mean_gain,
        100 * product(1 + mean_gain) OVER (ORDER BY r.trade_date) AS index_level,
        avg(gain - (later.nasdaq_close - earlier.nasdaq_close) / earlier.nasdaq_close) AS excess
    FROM listing_returns r
    LEFT JOIN build_market_series earlier ON earlier.trade_date = r.previous_date AND earlier.nasdaq_close > 0
    LEFT JOIN build_market_series later ON later.trade_date = r.trade_date AND later.nasdaq_close > 0
    GROUP BY r.trade_date
)
SELECT
    trade_date,
    n_listings,
    if(abs(mean_gain) < 1e-9, 0, mean_gain) AS mean_return,
    index_level,
    if(loss < 1e-9, 0, loss) AS drawdown,
    if(abs(excess) < 1e-9, 0, excess) AS mean_excess
FROM (SELECT *, 1 - index_level / greatest(100, max(index_level) OVER (ORDER BY trade_date)) AS loss FROM levels)
