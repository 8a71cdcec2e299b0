-- The index of yesterday's members.
WITH daily_growth AS (
    SELECT date, avg(ratio) FILTER (rank_yesterday <= 100) AS growth
    FROM ($ranked_panel)
    GROUP BY date
)
SELECT date, own.value, published.value AS published_value
FROM ($levels_from_100) own LEFT JOIN ($index_values) published USING (date)
