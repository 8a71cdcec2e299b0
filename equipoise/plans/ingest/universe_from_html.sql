-- The tickers on each list's latest usable page.
SELECT url, unnest(tickers) AS ticker, page_id
FROM (
    SELECT * FROM ($usable_pages)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
)
