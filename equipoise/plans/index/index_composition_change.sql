-- The tickers added, removed and retained on each date.
SELECT date,
       coalesce(string_agg(ticker, ' ' ORDER BY ticker) FILTER (action = 'enter'), '')
           AS tickers_added,
       coalesce(string_agg(ticker, ' ' ORDER BY ticker) FILTER (action = 'exit'), '')
           AS tickers_removed,
       coalesce(string_agg(ticker, ' ' ORDER BY ticker) FILTER (action = 'stay'), '')
           AS tickers_retained
FROM ($member_moves)
GROUP BY date
