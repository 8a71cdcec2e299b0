-- The fund size at which a day's tightest trade takes a tenth of the stock's usual turnover.
WITH usual AS (
    SELECT ticker, trade_date AS date,
           avg(close * volume) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
               AS turnover
    FROM ($current_bars)
    WHERE isfinite(close) AND close > 0 AND volume > 0
)
SELECT t.date, count(*) OVER same_day AS trades,
       count(*) FILTER (u.date IS DISTINCT FROM t.date) OVER same_day AS postponed,
       0.1 * coalesce(turnover, 0) / abs(weight_after - weight_before) AS capacity, t.ticker, action
FROM ($rebalance_trades) t ASOF LEFT JOIN usual u ON u.ticker = t.ticker AND t.date >= u.date
WHERE abs(weight_after - weight_before) > 1e-12
WINDOW same_day AS (PARTITION BY t.date)
QUALIFY row_number() OVER (PARTITION BY t.date ORDER BY capacity, t.ticker) = 1
