-- The trading day behind each requested date.
SELECT date, trade_date, (date - trade_date)::INT AS age_days, count(ticker) AS tickers,
       count(*) FILTER (isfinite(close)) AS priced
FROM (SELECT DISTINCT date FROM ($calendar_days))
LEFT JOIN ($supplying_days) USING (date)
LEFT JOIN ($universe_bars) USING (trade_date)
GROUP BY date, trade_date
