-- What becomes of each universe ticker on each trading day.
WITH quoted AS ($universe_bars), outcomes AS (
    SELECT trade_date,
           CASE WHEN quoted.fetched_at IS NULL THEN 'no_bar'
                WHEN isfinite(close) IS NOT TRUE THEN 'no_close'
                WHEN shares_outstanding IS NULL THEN 'no_shares' ELSE 'loaded' END AS outcome
    FROM (SELECT DISTINCT ticker, unnest((SELECT list(DISTINCT trade_date) FROM quoted)) trade_date
          FROM ($universe_from_html))
    LEFT JOIN quoted USING (trade_date, ticker)
    LEFT JOIN ($shares_from_json) USING (ticker)
)
SELECT trade_date,
       count(*) FILTER (outcome = 'no_bar') AS no_bar,
       count(*) FILTER (outcome = 'no_close') AS no_close,
       count(*) FILTER (outcome = 'no_shares') AS no_shares,
       count(*) FILTER (outcome = 'loaded') AS loaded
FROM outcomes
GROUP BY trade_date
