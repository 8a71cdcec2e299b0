-- The universe's current bars of the second quarter.
SELECT * EXCLUDE (fetched_at)
FROM ($universe_bars)
WHERE trade_date >= DATE '2024-04-01' AND trade_date < DATE '2024-07-01'
