-- The mean member return of each date.
SELECT date AS trade_date, avg(daily_return) AS index_return
FROM ($constituent_returns)
GROUP BY date
