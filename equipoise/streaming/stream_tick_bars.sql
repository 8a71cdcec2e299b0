-- Five-minute bars of the sound trades that came in time.
SELECT ticker, time_bucket(INTERVAL 5 MINUTE, traded_at) AS window_start,
       first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY traded_at, trade_id) AS close, sum(quantity)::BIGINT AS volume,
       sum(price * quantity) / sum(quantity) AS vwap, count(*) AS trades
FROM (SELECT DISTINCT * FROM trade_ticks)
WHERE isfinite(price) AND price > 0 AND quantity > 0
  AND received_at <= traded_at + INTERVAL 10 MINUTE
GROUP BY 1, 2
