-- Moves between size deciles from month end to month end.
WITH deciles AS (
    SELECT date, ticker, (1 + 10 * (rank - 1) // count(*) OVER (PARTITION BY date))::INT AS decile
    FROM ($ranked_panel)
    QUALIFY date = max(date) OVER (PARTITION BY date_trunc('month', date))
), steps AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS earlier_date
    FROM (SELECT DISTINCT date FROM deciles)
    QUALIFY earlier_date IS NOT NULL
)
SELECT date, coalesce(old.decile, 0) AS from_decile, coalesce(new.decile, 0) AS to_decile,
       count(*) AS tickers
FROM (SELECT s.date, ticker, decile FROM steps s JOIN deciles d ON d.date = earlier_date) old
FULL JOIN (SELECT date, ticker, decile FROM steps JOIN deciles USING (date)) new
    USING (date, ticker)
GROUP BY ALL
