-- The members' returns since the day before.
SELECT date, ticker, close AS close_today, close_yesterday, ratio - 1 AS daily_return
FROM ($ranked_panel)
WHERE rank <= 100 AND ratio IS NOT NULL
