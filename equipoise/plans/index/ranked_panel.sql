-- The panel with each row's rank and, if that close is above zero, its row of the day before.
WITH ranks AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY market_cap DESC, ticker)::INT AS rank
    FROM ($stocks_base)
)
SELECT t.*, y.close AS close_yesterday, y.market_cap AS cap_yesterday, y.rank AS rank_yesterday,
       t.close / y.close AS ratio
FROM ranks t
LEFT JOIN (SELECT * FROM ranks WHERE close > 0) y ON y.ticker = t.ticker AND y.date = t.date - 1
