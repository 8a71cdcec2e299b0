-- Runs of five or more equal closes.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date)
              - row_number() OVER (PARTITION BY ticker, close ORDER BY trade_date) AS run
    FROM ($current_bars)
    WHERE isfinite(close)
)
SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bars, close
FROM numbered
GROUP BY ticker, close, run
HAVING bars >= 5
