-- The 100 largest stocks of each date.
SELECT date, ticker AS tickers, rank FROM ($ranked_panel) WHERE rank <= 100
