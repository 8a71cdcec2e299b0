-- Growth and volatility over the trailing 30 days.
SELECT ticker, trade_date, count(*) OVER recent AS observations,
       product(1 + total_return) OVER recent AS growth,
       if(observations >= 10, stddev_samp(total_return) OVER recent * sqrt(252), NULL) AS volatility
FROM ($total_returns)
WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date
                  RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
