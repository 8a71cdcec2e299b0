-- The index weighted by yesterday's caps.
WITH daily_growth AS (
    SELECT date, sum(ratio * weight) / sum(weight) AS growth
    FROM (SELECT *, if(rank <= 100 AND cap_yesterday > 0, cap_yesterday, NULL) AS weight
          FROM ($ranked_panel))
    GROUP BY date
)
SELECT date, own.value, published.value AS equal_value
FROM ($levels_from_100) own LEFT JOIN ($index_values) published USING (date)
