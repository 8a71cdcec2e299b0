-- The current bars of the tickers on any list.
SELECT * FROM ($current_bars) WHERE ticker IN (SELECT ticker FROM ($universe_from_html))
