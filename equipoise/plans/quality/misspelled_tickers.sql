-- Tickers that differ from their standard spelling, and the closes that they hide.
WITH current AS ($current_bars), strays AS (
    SELECT *, replace(upper(trim(ticker, ' ')), '.', '-') AS standard_ticker
    FROM current
    WHERE ticker <> standard_ticker
)
SELECT s.ticker, standard_ticker, count(*) AS days,
       count(*) FILTER (isfinite(s.close) AND isfinite(c.close) IS NOT TRUE) AS recoverable_days,
       standard_ticker IN (SELECT ticker FROM ($universe_from_html)) AS is_eligible
FROM strays s
LEFT JOIN current c ON c.ticker = standard_ticker AND c.trade_date = s.trade_date
GROUP BY s.ticker, standard_ticker
