-- Levels when each date is loaded by the first request that reaches it.
WITH asked AS (
    SELECT run_id, date, trade_date, dense_rank() OVER (ORDER BY submitted_at, run_id) AS turn
    FROM ($calendar_days)
    JOIN run_requests USING (run_id)
    LEFT JOIN ($supplying_days) USING (date)
    QUALIFY bool_and(trade_date IS NOT NULL) OVER (PARTITION BY run_id ORDER BY date)
), loads AS (
    SELECT date, min(turn) AS turn, arg_min(run_id, turn) AS run_id FROM asked GROUP BY date
), panel AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY market_cap DESC, ticker) AS rank
    FROM ($carried_caps)
), days AS (
    SELECT l.date, l.run_id,
           EXISTS (FROM loads y WHERE y.date = l.date - 1 AND y.turn <= l.turn)
               AND l.date - 1 IN (SELECT date FROM panel) AS follows,
           (SELECT avg(t.close / nullif(y.close, 0))
            FROM panel t JOIN panel y ON y.ticker = t.ticker AND y.date = t.date - 1
            WHERE t.date = l.date AND t.rank <= 100 AND y.close > 0) AS growth
    FROM loads l
), levels AS (
    WITH RECURSIVE extended AS (
        SELECT date, 100::DOUBLE AS value, run_id FROM days WHERE NOT follows
        UNION ALL
        SELECT d.date, round((growth * coalesce(e.value, 100))::VARCHAR::DECIMAL(38, 18), 2),
               d.run_id
        FROM extended e JOIN days d ON d.date = e.date + 1 AND d.follows
    )
    FROM extended
)
SELECT * FROM levels WHERE value IS NOT NULL
