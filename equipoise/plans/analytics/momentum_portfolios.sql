-- Monthly growth of the quintiles of three-month growth.
WITH monthly AS (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month,
           product(1 + total_return ORDER BY trade_date) AS growth
    FROM ($total_returns)
    GROUP BY 1, 2
), scores AS (
    SELECT held.month, ticker, round(product(growth ORDER BY past.month), 8) AS score
    FROM (SELECT DISTINCT month FROM monthly) held
    JOIN monthly past ON datediff('month', past.month, held.month) BETWEEN 1 AND 3
    GROUP BY 1, 2
    HAVING count(*) = 3
), quintiles AS (
    SELECT *, (1 + 5 * (row_number() OVER (PARTITION BY month ORDER BY score DESC, ticker) - 1)
                   // count(*) OVER (PARTITION BY month))::INT AS quintile
    FROM scores
)
SELECT month, quintile, count(*) AS tickers, avg(coalesce(growth, 1)) AS growth
FROM quintiles LEFT JOIN monthly USING (ticker, month)
GROUP BY month, quintile
