-- Weights before and after each day's rebalance.
WITH priced AS (FROM ($stocks_base) WHERE close > 0), drifts AS (
    SELECT m.date, m.ticker, action,
           if(action = 'enter', NULL, coalesce(t.close / y.close, 1)) AS drift
    FROM ($member_moves) m
    LEFT JOIN priced t ON t.ticker = m.ticker AND t.date = m.date
    LEFT JOIN priced y ON y.ticker = m.ticker AND y.date = m.earlier_date
)
SELECT date, ticker, action, coalesce(drift / sum(drift) OVER same_day, 0) AS weight_before,
       if(action = 'exit', 0, 1 / count(*) FILTER (action <> 'exit') OVER same_day) AS weight_after
FROM drifts
WINDOW same_day AS (PARTITION BY date)
