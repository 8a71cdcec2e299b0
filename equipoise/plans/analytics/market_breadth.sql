-- Rising and falling stocks, and new highs and lows over 20 bars.
WITH compared AS (
    SELECT trade_date, close, lag(close) OVER recent AS previous,
           count(*) OVER recent = 20 AS is_seasoned,
           max(close) OVER recent AS highest, min(close) OVER recent AS lowest
    FROM ($current_bars)
    WHERE isfinite(close) AND close > 0
    WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date
                      ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT trade_date,
       count(*) FILTER (close > previous) AS advancers,
       count(*) FILTER (close < previous) AS decliners,
       count(*) FILTER (close = previous) AS unchanged,
       count(*) FILTER (is_seasoned AND close > highest) AS new_highs,
       count(*) FILTER (is_seasoned AND close < lowest) AS new_lows
FROM compared
GROUP BY trade_date
