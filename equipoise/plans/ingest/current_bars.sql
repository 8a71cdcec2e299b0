-- The latest fetch of each date and ticker, with NaN turned into null.
SELECT trade_date, ticker,
       if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
       if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
       volume, fetched_at
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY trade_date, ticker ORDER BY fetched_at DESC) = 1
