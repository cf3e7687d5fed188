-- uses: build_market_series
WITH daily AS (
    SELECT trade_date, vix_close,
           ln(if(nasdaq_close > 0 AND previous > 0, nasdaq_close / previous, NULL)) AS log_return
    FROM (SELECT *, lag(nasdaq_close) OVER (ORDER BY trade_date) AS previous FROM build_market_series)
)
SELECT *,
       if(count(log_return) OVER w = 30, sum(log_return) OVER w, NULL) AS nasdaq_30d_return,
       if(count(log_return) OVER w = 30, stddev_samp(log_return) OVER w * sqrt(252), NULL) AS nasdaq_30d_volatility
FROM daily
WINDOW w AS (ORDER BY trade_date ROWS 29 PRECEDING)
