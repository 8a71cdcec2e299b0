-- Returns from close to close, with the splits and dividends in between.
WITH steps AS (
    SELECT ticker, trade_date, close, lag(trade_date) OVER history AS previous_date,
           lag(close) OVER history AS previous_close
    FROM ($current_bars)
    WHERE isfinite(close) AND close > 0
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
    QUALIFY previous_date IS NOT NULL
)
SELECT s.ticker, trade_date, previous_date,
       coalesce(product(amount ORDER BY ex_date) FILTER (kind = 'split'), 1) AS split_factor,
       coalesce(sum(amount ORDER BY ex_date) FILTER (kind = 'dividend'), 0) AS dividend,
       (close + dividend) * split_factor / previous_close - 1 AS total_return
FROM steps s
LEFT JOIN ($counted_actions) a
  ON a.ticker = s.ticker AND ex_date > previous_date AND ex_date <= trade_date
GROUP BY s.ticker, trade_date, previous_date, close, previous_close
