-- Size weights, with the excess over five percent spread again until none is left.
WITH sized AS (
    SELECT date, ticker, market_cap FROM ($ranked_panel) WHERE rank <= 100 AND market_cap > 0
), scales AS (
    WITH RECURSIVE spread AS (
        SELECT date, 0 AS step, 1 / sum(market_cap) AS scale
        FROM sized GROUP BY date HAVING count(*) > 20
        UNION ALL
        SELECT date, step + 1,
               (1 - 0.05 * count(*) FILTER (scale * market_cap > 0.05))
                   / sum(market_cap) FILTER (scale * market_cap <= 0.05)
        FROM spread JOIN sized USING (date)
        WHERE step < 20
        GROUP BY date, step
    )
    FROM spread WHERE step = 20
)
SELECT date, ticker,
       if(scale IS NULL, 1 / count(*) OVER (PARTITION BY date), least(0.05, scale * market_cap))
           AS weight
FROM sized LEFT JOIN scales USING (date)
