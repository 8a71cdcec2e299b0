-- The levels of every user-defined index.
WITH seats AS (
    SELECT index_id, date, ratio, coalesce(base_value, 100) AS base_level
    FROM index_specs
    JOIN ($universe_from_html) USING (url)
    JOIN ($ranked_panel) USING (ticker)
    WHERE date >= coalesce(start_date, date) AND isfinite(base_level) AND base_level > 0
    QUALIFY row_number() OVER (PARTITION BY index_id, date ORDER BY rank) <= coalesce(top_n, 100)
), growth AS (
    SELECT index_id AS series, date, base_level AS base_value, avg(ratio) AS growth,
           count(*) AS members
    FROM seats
    GROUP BY ALL
), indices AS (SELECT DISTINCT series, base_value FROM growth)
SELECT series AS index_id, date, value, members
FROM ($chained_levels) JOIN growth USING (series, date)
