-- Runs of market days on which a ticker has no close.
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM ($unpriced_days)
GROUP BY ticker, priced_on
