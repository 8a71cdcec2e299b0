-- The extent of two reports refreshed from all dates, and of two left as of June.
WITH moves AS ($level_moves), june AS (
    SELECT DISTINCT date FROM ($index_stocks) WHERE date <= DATE '2024-06-30'
)
SELECT 'index_performance' AS report, count(*) AS row_count, max(date) AS last_date FROM moves
UNION ALL SELECT 'index_summary', least(count(*), 1), max(date) FROM moves
UNION ALL SELECT 'index_composition', count(*), max(date) FROM june
UNION ALL SELECT 'index_composition_change', count(*), max(date) FROM june
