-- Best and worst day, growth and drawdown per ticker.
WITH paths AS (
    SELECT *, product(1 + total_return) OVER (PARTITION BY ticker ORDER BY trade_date) AS wealth
    FROM ($total_returns)
), peaks AS (
    SELECT *, greatest(1, max(wealth) OVER (PARTITION BY ticker ORDER BY trade_date)) AS peak
    FROM paths
)
SELECT ticker, max(trade_date) AS latest_date,
       first(trade_date ORDER BY total_return DESC, trade_date) AS best_day,
       max(total_return) AS best_return,
       first(trade_date ORDER BY total_return, trade_date) AS worst_day,
       min(total_return) AS worst_return,
       arg_max(wealth, trade_date) AS growth, min(wealth / peak) AS drawdown_ratio
FROM peaks
GROUP BY ticker
