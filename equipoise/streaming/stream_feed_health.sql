-- The rows received in each five minutes, and how many were late or faulty.
SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start, count(*) AS received,
       count(*) FILTER (is_sound AND received_at > traded_at + INTERVAL 10 MINUTE) AS late,
       count(*) FILTER (is_sound IS NOT TRUE) AS faulty,
       max(date_diff('microsecond', traded_at, received_at)) / 1e6 AS max_delay_seconds
FROM (SELECT *, isfinite(price) AND price > 0 AND quantity > 0 AS is_sound FROM trade_ticks)
GROUP BY 1
