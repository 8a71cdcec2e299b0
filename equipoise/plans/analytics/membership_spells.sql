-- Unbroken stays in the index.
WITH numbered AS (
    SELECT *, max(date) OVER () AS final_date,
           dense_rank() OVER (ORDER BY date)
               - row_number() OVER (PARTITION BY tickers ORDER BY date) AS run
    FROM ($index_stocks)
)
SELECT tickers AS ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       min(rank) AS best_rank, bool_or(date = final_date) AS is_current
FROM numbered
GROUP BY tickers, run
