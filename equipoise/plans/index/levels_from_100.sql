-- Levels of a single index, from the enclosing query's daily_growth(date, growth).
WITH indices AS (SELECT 0 AS series, 100 AS base_value),
     growth AS (SELECT 0 AS series, date, growth FROM daily_growth)
SELECT date, value FROM ($chained_levels)
