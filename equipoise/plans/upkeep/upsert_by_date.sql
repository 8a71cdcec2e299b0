-- Levels as known at the end of June, restated from April on with all inputs.
WITH first_levels AS (
    WITH daily_growth AS (
        SELECT date, avg(ratio) FILTER (rank <= 100) AS growth
        FROM ($first_half_panel) GROUP BY date
    )
    SELECT date, value AS old_value FROM ($levels_from_100) WHERE date <= DATE '2024-06-30'
), days AS (
    SELECT date, avg(ratio) FILTER (rank <= 100) AS growth FROM ($ranked_panel) GROUP BY date
), restated AS (
    WITH RECURSIVE extended AS (
        SELECT DATE '2024-03-31' AS date, max(old_value) AS value
        FROM first_levels WHERE date = DATE '2024-03-31'
        UNION ALL
        SELECT e.date + 1,
               CASE WHEN y.date IS NULL THEN 100
                    ELSE round((t.growth * coalesce(e.value, 100))::VARCHAR::DECIMAL(38, 18), 2) END
        FROM extended e
        LEFT JOIN days y ON y.date = e.date
        LEFT JOIN days t ON t.date = e.date + 1
        WHERE e.date < DATE '2024-12-31'
    )
    FROM extended WHERE date >= DATE '2024-04-01' AND value IS NOT NULL
)
SELECT date, coalesce(restated.value, old_value) AS value, old_value,
       CASE WHEN restated.value IS NULL THEN 'kept' WHEN old_value IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action
FROM first_levels FULL JOIN restated USING (date)
