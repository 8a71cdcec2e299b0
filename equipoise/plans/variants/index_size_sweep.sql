-- The index at five sizes.
WITH indices AS (
    SELECT unnest(['10', '100', '500', '4000', 'all']) AS series, 100 AS base_value
), growth AS (
    SELECT series, date, avg(ratio) AS growth
    FROM ($ranked_panel) JOIN indices ON rank <= coalesce(try_cast(series AS INT), rank)
    GROUP BY series, date
)
SELECT series AS index_size, date, value FROM ($chained_levels)
