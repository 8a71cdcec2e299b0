-- Each security's latest close on every session, in today's shares. Symbols are traced step by step.
WITH RECURSIVE sessions AS (
    SELECT DISTINCT calendar_date AS date FROM exchange_calendar
    WHERE is_open AND year(calendar_date) = 2024
), renames AS (
    SELECT ticker, ex_date, arg_max(new_ticker, action_id) AS new_ticker
    FROM corporate_actions
    WHERE kind = 'rename' AND ex_date IS NOT NULL AND new_ticker IS NOT NULL
    GROUP BY ticker, ex_date
), events AS (
    SELECT ticker, ex_date, max(new_ticker) AS new_ticker,
           lag(ex_date, 1, DATE '-infinity') OVER (PARTITION BY ticker ORDER BY ex_date) AS since
    FROM (FROM renames UNION ALL SELECT new_ticker, ex_date, NULL FROM renames)
    GROUP BY ticker, ex_date
), closes AS (
    SELECT ticker, date, close
    FROM ($current_bars) JOIN sessions ON date = trade_date
    WHERE isfinite(close) AND close > 0
), splits AS (
    SELECT ticker, ex_date AS date, amount FROM ($counted_actions) WHERE kind = 'split'
), traces AS (
    SELECT ticker, date, ticker AS security, date AS reached
    FROM (SELECT ticker, date FROM closes UNION SELECT ticker, date FROM splits)
    UNION ALL
    SELECT t.ticker, t.date, if(e.ex_date IS NULL, t.security, e.new_ticker), e.ex_date
    FROM traces t
    LEFT JOIN events e ON e.ticker = t.security AND t.reached >= since AND t.reached < e.ex_date
    WHERE t.reached IS NOT NULL AND t.security IS NOT NULL
), traced AS (
    SELECT ticker, date, security FROM traces WHERE reached IS NULL
), kept AS (
    SELECT security, date, min(ticker) AS ticker, arg_min(close, ticker) AS close
    FROM closes JOIN traced USING (ticker, date)
    GROUP BY security, date
), adjusted AS (
    SELECT k.security, k.date, k.ticker, close / coalesce(product(amount), 1) AS adjusted_close
    FROM kept k
    LEFT JOIN (FROM splits JOIN traced USING (ticker, date)) s
      ON s.security = k.security AND s.date > k.date
    GROUP BY k.security, k.date, k.ticker, close
)
SELECT d.security, d.date, a.ticker, a.date < d.date AS halted, adjusted_close
FROM (FROM (SELECT DISTINCT security FROM kept), sessions) d
ASOF JOIN adjusted a ON a.security = d.security AND d.date >= a.date
LEFT JOIN listings l ON l.ticker = d.security
WHERE delisted_on IS NULL OR d.date < delisted_on
