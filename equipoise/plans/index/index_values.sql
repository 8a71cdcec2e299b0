-- The index level.
WITH daily_growth AS (
    SELECT date, avg(ratio) FILTER (rank <= 100) AS growth
    FROM ($ranked_panel)
    GROUP BY date
)
SELECT date, value FROM ($levels_from_100)
