-- The panel with company names.
SELECT date, ticker, nullif(company_name, '') AS company_name, close, shares_outstanding, market_cap
FROM ($stocks_base) LEFT JOIN listings USING (ticker)
