-- Every level but the first, with its percent move and the very first level.
SELECT date, value, (value / nullif(lag(value) OVER series, 0) - 1) * 100 AS move,
       first_value(value) OVER series AS first_level
FROM ($index_values)
WINDOW series AS (ORDER BY date)
QUALIFY row_number() OVER series > 1
