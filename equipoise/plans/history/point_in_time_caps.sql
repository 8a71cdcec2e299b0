-- Market caps from the pages and lookups known on each trading day.
WITH pages AS (
    SELECT *, fetched_at::DATE AS known_from,
           lead(fetched_at::DATE, 1, DATE 'infinity')
               OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS known_until
    FROM ($usable_pages)
), entries AS (
    SELECT unnest(tickers) AS ticker, known_from, known_until FROM pages
)
SELECT b.trade_date, b.ticker, b.close, s.shares_outstanding,
       b.close * s.shares_outstanding AS market_cap
FROM ($current_bars) b
ASOF JOIN (FROM ($payload_ingest) WHERE shares_outstanding <> 0) s
  ON s.ticker = b.ticker AND (b.trade_date + 1)::TIMESTAMP > s.fetched_at
WHERE isfinite(b.close) AND EXISTS (
    FROM entries e
    WHERE e.ticker = b.ticker AND b.trade_date >= known_from AND b.trade_date < known_until)
