-- The index with splits neutralised and dividends reinvested.
WITH supplied AS (
    SELECT *, lag(trade_date) OVER (ORDER BY date) AS day_before FROM ($supplying_days)
), moves AS (
    SELECT date,
           (close + coalesce(sum(amount) FILTER (kind = 'dividend'), 0))
               * coalesce(product(amount) FILTER (kind = 'split'), 1) / close_yesterday AS ratio
    FROM (FROM ($ranked_panel) WHERE rank <= 100) m
    JOIN supplied USING (date)
    LEFT JOIN ($counted_actions) a
      ON a.ticker = m.ticker AND ex_date > day_before AND ex_date <= trade_date
    GROUP BY date, m.ticker, close, close_yesterday
), daily_growth AS (
    SELECT date, avg(ratio) AS growth FROM moves GROUP BY date
)
SELECT date, own.value, published.value AS price_value
FROM ($levels_from_100) own LEFT JOIN ($index_values) published USING (date)
