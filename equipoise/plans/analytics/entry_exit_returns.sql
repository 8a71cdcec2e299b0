-- Mean returns over the index in the ten sessions either side of an entry or an exit.
WITH sessions AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS number
    FROM (SELECT DISTINCT trade_date FROM ($supplying_days) SEMI JOIN ($index_stocks) USING (date))
), changes AS (
    SELECT ticker, action, number AS changed_in
    FROM ($member_moves) JOIN sessions ON date = trade_date
    WHERE action <> 'stay' AND number > 1
)
SELECT action, (number - changed_in)::INT AS session, count(*) AS events,
       avg(total_return - index_return) AS excess_return
FROM ($total_returns)
JOIN ($index_returns) USING (trade_date)
JOIN sessions USING (trade_date)
JOIN changes USING (ticker)
WHERE abs(number - changed_in) <= 10
GROUP BY 1, 2
