-- Market days without a close between two that have one, with the last close before them.
WITH priced AS (
    SELECT ticker, trade_date AS priced_on, close AS last_close,
           lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS priced_again
    FROM ($current_bars)
    WHERE isfinite(close)
)
SELECT ticker, priced_on, last_close, trade_date
FROM priced
JOIN (SELECT DISTINCT trade_date FROM price_bars)
  ON trade_date > priced_on AND trade_date < priced_again
