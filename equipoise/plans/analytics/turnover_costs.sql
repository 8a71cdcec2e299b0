-- The level after paying a thousandth of the value of every trade.
WITH days AS (
    SELECT date, count(*) FILTER (action = 'enter') AS entries,
           sum(abs(weight_after - weight_before)) AS traded
    FROM ($rebalance_trades)
    GROUP BY date
)
SELECT date, entries, traded, value,
       value * product(1 - 0.001 * traded) OVER (ORDER BY date) AS net_value
FROM days LEFT JOIN ($index_values) USING (date)
