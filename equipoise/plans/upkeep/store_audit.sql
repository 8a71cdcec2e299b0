-- How the panel as known at the end of June differs from the one that all inputs give.
WITH stored AS ($first_half_panel),
     fresh AS (FROM ($stocks_base) WHERE date IN (SELECT date FROM stored))
SELECT date, count(stored.close) AS stored_rows,
       count(*) FILTER (stored.close IS NULL) AS missing_rows,
       count(*) FILTER (fresh.close IS NULL) AS surplus_rows,
       count(*) FILTER (stored.close <> fresh.close) AS changed_closes,
       count(*) FILTER (stored.shares_outstanding <> fresh.shares_outstanding) AS changed_shares
FROM stored FULL JOIN fresh USING (date, ticker)
GROUP BY date
