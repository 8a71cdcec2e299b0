-- The latest holdings with names, sectors, weights and the level.
SELECT date, ticker, rank, company_name, sector, close, market_cap,
       1 / count(*) OVER () AS weight, value
FROM ($current_members)
LEFT JOIN listings USING (ticker)
LEFT JOIN ($index_values) USING (date)
