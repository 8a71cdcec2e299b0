-- What a complete store holds for each date.
SELECT date, count(ticker) AS base_rows, least(count(ticker), 100) AS members, value
FROM ($default_dates)
LEFT JOIN ($stocks_base) USING (date)
LEFT JOIN ($index_values) USING (date)
GROUP BY date, value
