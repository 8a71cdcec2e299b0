-- Compacting changes no row, so the tables are those of a single load.
SELECT dataset, date, count(*) AS row_count, sum(amount) AS total
FROM (
    SELECT 'stocks_base' AS dataset, date, market_cap AS amount FROM ($stocks_base)
    UNION ALL SELECT 'index_stocks', date, rank FROM ($index_stocks)
    UNION ALL SELECT 'index_values', date, value FROM ($index_values)
)
GROUP BY dataset, date
