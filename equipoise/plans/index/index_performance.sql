-- Daily and cumulative returns; the latter count from the report's own first row.
SELECT date, value, round(move::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS daily_pct_return,
       round(((value / nullif(first_value(value) OVER (ORDER BY date), 0) - 1) * 100)
             ::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS cumulative_pct_return
FROM ($level_moves)
