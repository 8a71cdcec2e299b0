-- Each day's last trade on the order book beside the close of the daily bar.
WITH last_trades AS (
    SELECT traded_at::DATE AS trade_date, ticker, traded_at AS last_trade_at, price AS last_price
    FROM trade_ticks
    WHERE isfinite(price) AND price > 0 AND list_contains(conditions, 'off_book') IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY trade_date, ticker
                               ORDER BY traded_at DESC, trade_id DESC) = 1
)
SELECT trade_date, ticker, last_trade_at, last_price, close, close / last_price - 1 AS deviation,
       CASE WHEN close IS NULL THEN 'no_close' WHEN abs(deviation) > 0.02 THEN 'differs'
            ELSE 'agrees' END AS status
FROM last_trades
LEFT JOIN (FROM ($current_bars) WHERE isfinite(close)) USING (trade_date, ticker)
