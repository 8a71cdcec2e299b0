-- Each sector's part of each month's summed index returns.
SELECT date_trunc('month', date)::DATE AS month, coalesce(sector, 'Unknown') AS sector,
       sum(part) AS contribution, count(*) AS member_days, count(DISTINCT ticker) AS tickers
FROM (SELECT *, daily_return / count(*) OVER (PARTITION BY date) AS part
      FROM ($constituent_returns))
LEFT JOIN listings USING (ticker)
GROUP BY 1, 2
