-- Each ticker's latest good lookup and the number of lookups after it.
WITH lookups AS ($payload_ingest)
SELECT ticker, shares_outstanding, fetched_at,
       (SELECT count(*) FROM lookups later
        WHERE later.ticker = good.ticker AND later.fetched_at > good.fetched_at) AS failures_since
FROM lookups good
WHERE shares_outstanding <> 0
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker)
