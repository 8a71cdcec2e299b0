-- The index over the caps known on each day.
WITH known AS ($point_in_time_caps), supplied AS (
    SELECT date, max(trade_date) AS trade_date
    FROM ($default_dates)
    JOIN (SELECT DISTINCT trade_date FROM known) ON date - trade_date BETWEEN 0 AND 9
    GROUP BY date
), panel AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY market_cap DESC, ticker) AS rank
    FROM supplied JOIN known USING (trade_date)
), daily_growth AS (
    SELECT t.date, count(*) AS base_rows,
           avg(t.close / y.close) FILTER (t.rank <= 100) AS growth
    FROM panel t
    LEFT JOIN (FROM panel WHERE close > 0) y ON y.ticker = t.ticker AND y.date = t.date - 1
    GROUP BY t.date
)
SELECT date, value, coalesce(base_rows, 0) AS base_rows
FROM ($levels_from_100) LEFT JOIN daily_growth USING (date)
