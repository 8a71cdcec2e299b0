-- The share count of each ticker whose latest lookup is good.
SELECT ticker, shares_outstanding, fetched_at
FROM ($payload_ingest)
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker) AND shares_outstanding <> 0
