-- Every date with a trading day 0 to 9 days back, and the latest such day.
SELECT trade_date + age::INT AS date, max(trade_date) AS trade_date
FROM (SELECT DISTINCT trade_date FROM ($universe_bars)), range(10) AS ages(age)
GROUP BY 1
