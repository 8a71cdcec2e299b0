-- Returns more than 12 median absolute deviations from their ticker's median.
WITH moves AS ($total_returns), usual AS (
    SELECT ticker, median(total_return) AS centre, mad(total_return) AS spread
    FROM moves
    GROUP BY ticker
    HAVING count(*) >= 20
)
SELECT ticker, trade_date, total_return, (total_return - centre) / nullif(spread, 0) AS score
FROM moves JOIN usual USING (ticker)
WHERE abs(score) > 12
