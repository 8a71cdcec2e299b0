-- The index at each half hour from 10:00 through 16:00.
WITH kept AS (
    SELECT ticker, traded_at, traded_at::DATE AS day, arg_max(price, trade_id) AS price
    FROM trade_ticks
    WHERE isfinite(price) AND price > 0
    GROUP BY ticker, traded_at
), marks AS (
    SELECT day, unnest(generate_series(day + TIME '10:00', day + TIME '16:00', INTERVAL 30 MINUTE))
                    AS mark
    FROM (SELECT DISTINCT day FROM kept)
), seats AS (
    SELECT mark, p.date, price, coalesce(price, close) / close AS ratio
    FROM marks
    JOIN (FROM ($stocks_base) WHERE close > 0) p ON p.date = marks.day - 1
    ASOF LEFT JOIN kept ON kept.ticker = p.ticker AND kept.day = marks.day AND mark >= traded_at
    QUALIFY row_number() OVER (
        PARTITION BY mark
        ORDER BY coalesce(price, close) * shares_outstanding DESC, p.ticker) <= 100
)
SELECT mark,
       round((coalesce(value, 100) * avg(ratio))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS value,
       count(price) AS traded_members
FROM seats LEFT JOIN ($index_values) USING (date)
GROUP BY mark, value
