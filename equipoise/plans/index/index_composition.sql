-- Each date's members in rank order.
SELECT date, string_agg(tickers, ',' ORDER BY rank) AS index_tickers
FROM ($index_stocks)
GROUP BY date
