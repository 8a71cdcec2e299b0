-- Levels of the enclosing query's indices(series, base_value), from its growth(series, date,
-- growth), which has a row wherever a series has members.
WITH RECURSIVE chain AS (
    SELECT series, base_value, DATE '2024-01-02' AS date, base_value::DOUBLE AS value
    FROM indices
    UNION ALL
    SELECT c.series, c.base_value, c.date + 1,
           CASE WHEN y.date IS NULL THEN c.base_value::DOUBLE
                ELSE round((t.growth * coalesce(c.value, c.base_value))::VARCHAR::DECIMAL(38, 18),
                           2)::DOUBLE END
    FROM chain c
    LEFT JOIN growth y ON y.series = c.series AND y.date = c.date
    LEFT JOIN growth t ON t.series = c.series AND t.date = c.date + 1
    WHERE c.date < DATE '2024-12-31'
)
SELECT series, date, value FROM chain WHERE value IS NOT NULL
