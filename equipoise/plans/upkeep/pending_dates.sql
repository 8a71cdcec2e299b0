-- The requested dates that each table lacks.
WITH stored AS (
    SELECT unnest(['stocks_base', 'index_stocks']) AS dataset, date
    FROM (SELECT DISTINCT date FROM ($stocks_base))
    UNION ALL
    SELECT 'index_values', date FROM ($index_values)
), asked AS (
    SELECT unnest(['stocks_base', 'index_stocks', 'index_values']) AS dataset, date
    FROM ($calendar_days)
)
SELECT dataset, date, count(*) AS requests
FROM asked ANTI JOIN stored USING (dataset, date)
GROUP BY ALL
