-- Each date of the store with a column of three of the reports.
SELECT date, base_rows, members, stored.value, daily_pct_return, index_tickers, tickers_added
FROM ($store_overview) stored
LEFT JOIN ($index_performance) USING (date)
LEFT JOIN ($index_composition) USING (date)
LEFT JOIN ($index_composition_change) USING (date)
