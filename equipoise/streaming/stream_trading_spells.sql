-- Runs of a ticker's trades that are at most 15 minutes apart.
WITH pauses AS (
    SELECT *, traded_at > lag(traded_at) OVER (PARTITION BY ticker ORDER BY traded_at)
                              + INTERVAL 15 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM trade_ticks)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ticker ORDER BY traded_at) AS spell
    FROM pauses
)
SELECT ticker, min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at,
       count(*) AS trades, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS volume
FROM numbered
GROUP BY ticker, spell
