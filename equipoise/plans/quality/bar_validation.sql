-- The distinct bars that break a rule.
WITH prices AS (
    SELECT DISTINCT trade_date, ticker, fetched_at, volume,
           if(isfinite(open), open, NULL) AS o, if(isfinite(high), high, NULL) AS h,
           if(isfinite(low), low, NULL) AS l, if(isfinite(close), close, NULL) AS c
    FROM price_bars
)
SELECT trade_date, ticker, fetched_at,
       concat_ws(',',
                 if(c IS NULL, 'no_close', NULL),
                 if(o IS NULL OR h IS NULL OR l IS NULL, 'no_range', NULL),
                 if(o <= 0 OR h <= 0 OR l <= 0 OR c <= 0, 'not_positive', NULL),
                 if(h < l, 'high_below_low', NULL),
                 if(c > h OR c < l, 'close_outside', NULL),
                 if(volume >= 0, NULL, 'bad_volume')) AS faults
FROM prices
WHERE faults <> ''
