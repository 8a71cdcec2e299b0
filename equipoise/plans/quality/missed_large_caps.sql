-- Stocks among the whole market's 100 largest that are on no list.
WITH supplied AS (
    SELECT date, max(trade_date) AS trade_date
    FROM ($default_dates)
    JOIN (SELECT DISTINCT trade_date FROM price_bars) ON date - trade_date BETWEEN 0 AND 9
    GROUP BY date
), market AS (
    SELECT date, ticker,
           row_number() OVER (PARTITION BY date
                              ORDER BY close * shares_outstanding DESC, ticker)::INT AS rank,
           close * shares_outstanding AS market_cap
    FROM supplied
    JOIN ($current_bars) USING (trade_date)
    JOIN ($shares_from_json) USING (ticker)
    WHERE isfinite(close)
)
SELECT * FROM market ANTI JOIN ($universe_from_html) USING (ticker) WHERE rank <= 100
