-- Exponentially weighted volatility with a decay of 0.94.
SELECT ticker, trade_date,
       sqrt(252 * list_reduce(squares, lambda past, square: 0.94 * past + 0.06 * square))
           AS volatility
FROM (SELECT *, list(total_return ** 2) OVER (PARTITION BY ticker ORDER BY trade_date) AS squares
      FROM ($total_returns))
