-- Periods with an unchanged share count.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY ticker, shares_outstanding ORDER BY fetched_at)
                  AS run
    FROM ($payload_ingest)
    WHERE shares_outstanding <> 0
)
SELECT ticker, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY ticker ORDER BY min(fetched_at)) AS valid_to,
       shares_outstanding, count(*) AS lookups
FROM numbered
GROUP BY ticker, shares_outstanding, run
