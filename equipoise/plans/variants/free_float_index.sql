-- The index of the stocks whose freely traded shares are worth the most.
WITH percents AS (
    SELECT DISTINCT ticker,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload, '/floatPercent') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN (payload ->> '/floatPercent')::DOUBLE END END AS percent
    FROM share_payloads SEMI JOIN ($shares_from_json) USING (ticker, fetched_at)
), seats AS (
    SELECT date, ratio, if(percent > 0 AND percent <= 100, percent / 100, 1) AS free_part
    FROM ($ranked_panel) JOIN percents USING (ticker)
    QUALIFY row_number() OVER (
        PARTITION BY date ORDER BY close * (shares_outstanding * free_part) DESC, ticker) <= 100
), daily_growth AS (
    SELECT date, avg(ratio) AS growth FROM seats GROUP BY date
)
SELECT date, own.value, published.value AS published_value
FROM ($levels_from_100) own LEFT JOIN ($index_values) published USING (date)
