-- Good lookups that differ from the one before by more than five percent.
SELECT ticker, fetched_at,
       lag(shares_outstanding) OVER (PARTITION BY ticker ORDER BY fetched_at) AS previous_shares,
       shares_outstanding
FROM ($payload_ingest)
WHERE shares_outstanding <> 0
QUALIFY 20 * abs(shares_outstanding - previous_shares) > abs(previous_shares)
