-- The performance and composition of two indices, with returns since each one's first level.
WITH indices AS (
    SELECT unnest([100, 20]) AS series, 100 AS base_value
), growth AS (
    SELECT series, date, avg(ratio) AS growth, string_agg(ticker, ',' ORDER BY rank) AS index_tickers
    FROM ($ranked_panel) JOIN indices ON rank <= series
    GROUP BY series, date
), moves AS (
    SELECT *, (value / nullif(lag(value) OVER history, 0) - 1) * 100 AS move,
           (value / nullif(first_value(value) OVER history, 0) - 1) * 100 AS total
    FROM ($chained_levels)
    WINDOW history AS (PARTITION BY series ORDER BY date)
    QUALIFY row_number() OVER history > 1
)
SELECT 'top' || series AS index_name, date, value,
       round(move::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS daily_pct_return,
       round(total::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS cumulative_pct_return, index_tickers
FROM moves LEFT JOIN growth USING (series, date)
