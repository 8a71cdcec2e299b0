-- Bars that came late or in several versions.
WITH fetches AS (
    SELECT *, row_number() OVER history > 1 AND close IS DISTINCT FROM lag(close) OVER history
                  AS is_change
    FROM (SELECT DISTINCT trade_date, ticker, fetched_at, if(isnan(close), NULL, close) AS close
          FROM price_bars)
    WINDOW history AS (PARTITION BY trade_date, ticker ORDER BY fetched_at)
)
SELECT trade_date, ticker, count(*) AS versions,
       (min(fetched_at)::DATE - trade_date)::INT AS days_late,
       arg_min_null(close, fetched_at) AS first_close,
       arg_max_null(close, fetched_at) AS last_close,
       max(fetched_at) AS last_fetched_at, count(*) FILTER (is_change) AS close_changes
FROM fetches
GROUP BY trade_date, ticker
HAVING versions > 1 OR days_late > 0
