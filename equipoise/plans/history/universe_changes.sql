-- Tickers on only one of two consecutive usable pages of a list.
WITH versions AS (
    SELECT *, lag(tickers) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS earlier
    FROM ($usable_pages)
), either AS (
    SELECT *, unnest(list_distinct(tickers || earlier)) AS ticker
    FROM versions
    WHERE earlier IS NOT NULL
)
SELECT page_id, ticker, url, fetched_at,
       if(list_contains(tickers, ticker), 'added', 'removed') AS change
FROM either
WHERE list_contains(tickers, ticker) <> list_contains(earlier, ticker)
