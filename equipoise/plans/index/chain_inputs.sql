-- What went into each date's level.
WITH days AS (
    SELECT date, count(ticker) AS members, count(ratio) AS moves, avg(ratio) AS growth, value
    FROM ($default_dates)
    LEFT JOIN (FROM ($ranked_panel) WHERE rank <= 100) USING (date)
    LEFT JOIN ($index_values) USING (date)
    GROUP BY date, value
)
SELECT t.*, coalesce(y.members, 0) > 0 AS has_prior, y.value AS prior_value,
       CASE WHEN t.value IS NULL THEN 'no_moves' WHEN NOT has_prior THEN 'started'
            WHEN y.value IS NULL THEN 'resumed' ELSE 'chained' END AS outcome
FROM days t LEFT JOIN days y ON y.date = t.date - 1
