-- The latest level, the best and worst day and the total return.
SELECT max(date) AS latest_date,
       last(value ORDER BY date) AS latest_value,
       first(date ORDER BY move DESC NULLS LAST, date) AS best_day,
       round(max(move), 2) AS best_day_return,
       first(date ORDER BY move NULLS FIRST, date) AS worst_day,
       round(first(move ORDER BY move NULLS FIRST, date), 2) AS worst_day_return,
       round((last(value ORDER BY date) / nullif(min(first_level), 0) - 1) * 100, 2)
           AS aggregate_return
FROM ($level_moves)
HAVING count(*) > 0
