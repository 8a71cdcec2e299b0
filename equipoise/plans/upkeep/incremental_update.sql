-- The index over a panel whose first half stays as it was known at the end of June.
WITH first_run AS (
    SELECT date, ticker, close, market_cap, rank, ratio FROM ($first_half_panel)
), first_levels AS (
    WITH daily_growth AS (
        SELECT date, avg(ratio) FILTER (rank <= 100) AS growth
        FROM first_run GROUP BY date
    )
    SELECT date, value FROM ($levels_from_100) WHERE date <= DATE '2024-06-30'
), panel AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY market_cap DESC, ticker) AS rank
    FROM (SELECT date, ticker, close, market_cap FROM first_run
          UNION ALL
          SELECT date, ticker, close, market_cap
          FROM ($stocks_base) ANTI JOIN first_run USING (date))
), days AS (
    SELECT t.date, count(*) AS base_rows, sum(t.market_cap) AS total_market_cap,
           avg(t.close / y.close) FILTER (t.rank <= 100) AS growth
    FROM panel t
    LEFT JOIN (FROM panel WHERE close > 0) y ON y.ticker = t.ticker AND y.date = t.date - 1
    GROUP BY t.date
), levels AS (
    WITH RECURSIVE extended AS (
        SELECT DATE '2024-01-02' AS date, 100::DOUBLE AS value
        UNION ALL
        SELECT e.date + 1,
               coalesce(stored.value, CASE WHEN y.date IS NULL THEN 100 ELSE
                   round((t.growth * coalesce(e.value, 100))::VARCHAR::DECIMAL(38, 18), 2) END)
        FROM extended e
        LEFT JOIN days y ON y.date = e.date
        LEFT JOIN days t ON t.date = e.date + 1
        LEFT JOIN first_levels stored ON stored.date = e.date + 1
        WHERE e.date < DATE '2024-12-31'
    )
    FROM extended WHERE value IS NOT NULL
)
SELECT date, value, coalesce(base_rows, 0) AS base_rows,
       coalesce(total_market_cap, 0) AS total_market_cap
FROM levels LEFT JOIN days USING (date)
