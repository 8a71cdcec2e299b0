-- The market caps of every date that some trading day supplies.
SELECT date, ticker, close, shares_outstanding, close * shares_outstanding AS market_cap
FROM ($supplying_days)
JOIN ($universe_bars) USING (trade_date)
JOIN ($shares_from_json) USING (ticker)
WHERE isfinite(close)
