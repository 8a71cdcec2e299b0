-- The last close before a gap, moved with the index in proportion to the ticker's beta.
SELECT ticker, trade_date, last_close,
       last_close * product(1 + beta * coalesce(index_return, 0))
           OVER (PARTITION BY ticker, priced_on ORDER BY trade_date) AS estimated_close
FROM ($unpriced_days)
JOIN ($ticker_betas) USING (ticker)
LEFT JOIN ($index_returns) USING (trade_date)
WHERE last_close > 0 AND beta IS NOT NULL
