-- Covariance and correlation of each pair of current members.
WITH held AS (FROM ($total_returns) SEMI JOIN ($current_members) USING (ticker))
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS observations,
       covar_samp(a.total_return, b.total_return) AS covariance,
       nullif(corr(a.total_return, b.total_return), 'NaN') AS correlation
FROM held a JOIN held b ON a.trade_date = b.trade_date AND a.ticker <= b.ticker
GROUP BY ALL
HAVING observations >= 20
