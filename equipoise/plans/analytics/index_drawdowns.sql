-- Stretches below an earlier high.
WITH marked AS (
    SELECT *, value < max(value) OVER (ORDER BY date) AS is_under FROM ($index_values)
), highs AS (FROM marked WHERE NOT is_under)
SELECT peak.date AS peak_date, first(low.date ORDER BY low.value, low.date) AS trough_date,
       (SELECT min(date) FROM highs WHERE date > peak.date) AS recovery_date,
       (min(low.value) / nullif(peak.value, 0) - 1) * 100 AS depth_pct
FROM (FROM marked WHERE is_under) low ASOF JOIN highs peak ON low.date > peak.date
GROUP BY peak.date, peak.value
