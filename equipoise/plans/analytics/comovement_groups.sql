-- Groups of tickers linked by a shared list and a correlation of 0.7.
WITH entries AS ($universe_from_html), moves AS ($total_returns), links AS (
    SELECT one, other
    FROM (SELECT DISTINCT a.ticker AS one, b.ticker AS other
          FROM entries a JOIN entries b USING (url))
    JOIN moves a ON a.ticker = one
    JOIN moves b ON b.ticker = other AND b.trade_date = a.trade_date
    GROUP BY one, other
    HAVING count(*) >= 60 AND nullif(corr(a.total_return, b.total_return), 'NaN') >= 0.7
), reachable AS (
    WITH RECURSIVE reach AS (
        SELECT ticker, ticker AS reached FROM entries
        UNION
        SELECT ticker, other FROM reach JOIN links ON one = reached
    )
    FROM reach
)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size FROM reachable GROUP BY ticker
