-- One index per sector.
WITH seats AS (
    SELECT coalesce(sector, 'Unknown') AS series, date, ratio
    FROM ($ranked_panel) LEFT JOIN listings USING (ticker)
    QUALIFY row_number() OVER (PARTITION BY series, date ORDER BY rank) <= 100
), growth AS (
    SELECT series, date, avg(ratio) AS growth, count(*) AS members
    FROM seats
    GROUP BY series, date
), indices AS (SELECT DISTINCT series, 100 AS base_value FROM growth)
SELECT series AS sector, date, value, members
FROM ($chained_levels) JOIN growth USING (series, date)
