-- Each ticker that is a member on a date or on the member date before, and on which of the two.
WITH seats AS ($index_stocks), steps AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS earlier_date
    FROM (SELECT DISTINCT date FROM seats)
), sides AS (
    SELECT date, earlier_date, tickers AS ticker, true AS is_now FROM steps JOIN seats USING (date)
    UNION ALL
    SELECT steps.date, earlier_date, tickers, false
    FROM steps JOIN seats ON seats.date = earlier_date
)
SELECT date, earlier_date, ticker,
       CASE WHEN count(*) = 2 THEN 'stay' WHEN bool_or(is_now) THEN 'enter' ELSE 'exit' END
           AS action
FROM sides
GROUP BY ALL
