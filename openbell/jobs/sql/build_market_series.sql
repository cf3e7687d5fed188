WITH latest AS (
    SELECT *
    FROM index_closes
    WHERE symbol IN ('^VOL', '^CMP') AND isfinite(close_price)
      AND trade_date >= DATE '2018-10-01' AND trade_date < DATE '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close_price DESC) = 1
)
SELECT trade_date, v.close_price AS vix_close, c.close_price AS nasdaq_close
FROM (FROM latest WHERE symbol = '^VOL') v
FULL JOIN (FROM latest WHERE symbol = '^CMP') c USING (trade_date)
