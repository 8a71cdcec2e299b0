-- The index when weights are reset on each month's first date.
WITH priced AS (
    SELECT date, ticker, close,
           row_number() OVER (PARTITION BY date ORDER BY market_cap DESC, ticker) AS rank
    FROM ($stocks_base)
    WHERE close > 0
), resets AS (
    SELECT min(date) AS reset_on FROM priced GROUP BY date_trunc('month', date)
), schedule AS (
    SELECT date, coalesce((SELECT max(reset_on) FROM resets WHERE reset_on < date), date)
                     AS rebalance_date
    FROM (SELECT DISTINCT date FROM priced)
), drifts AS (
    SELECT s.date, rebalance_date, avg(latest.close / bought.close) AS drift
    FROM schedule s
    JOIN priced bought ON bought.date = rebalance_date AND bought.rank <= 100
    ASOF JOIN priced latest ON latest.ticker = bought.ticker AND s.date >= latest.date
    GROUP BY ALL
)
SELECT date, rebalance_date,
       100 * drift * (SELECT product(past.drift)
                      FROM drifts past JOIN resets ON reset_on = past.date
                      WHERE past.date <= d.rebalance_date) AS value
FROM drifts d
