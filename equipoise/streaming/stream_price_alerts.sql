-- Trades more than five percent away from a close of the ten days before.
SELECT trade_id, t.ticker, traded_at, price, close AS previous_close,
       if(price > close, 'up', 'down') AS direction
FROM (SELECT DISTINCT * FROM trade_ticks WHERE isfinite(price) AND price > 0) t
ASOF JOIN (FROM ($current_bars) WHERE isfinite(close) AND close > 0) b
  ON b.ticker = t.ticker AND traded_at::DATE > trade_date
WHERE traded_at::DATE - trade_date <= 10
  AND (price > 1.05::DOUBLE * close OR price < 0.95::DOUBLE * close)
