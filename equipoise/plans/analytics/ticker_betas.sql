-- Each ticker's regression on the index.
SELECT ticker, count(*) AS observations,
       nullif(regr_slope(total_return, index_return), 'NaN') AS beta,
       nullif(regr_intercept(total_return, index_return), 'NaN') AS alpha,
       nullif(corr(total_return, index_return), 'NaN') AS correlation
FROM ($total_returns) JOIN ($index_returns) USING (trade_date)
GROUP BY ticker
HAVING observations >= 20
