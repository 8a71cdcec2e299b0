-- Daily bars rolled up by month.
SELECT ticker, date_trunc('month', trade_date)::DATE AS month,
       arg_min_null(if(isfinite(open), open, NULL), trade_date) AS open,
       max(high) FILTER (isfinite(high)) AS high, min(low) FILTER (isfinite(low)) AS low,
       arg_max(close, trade_date) AS close,
       coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS volume, count(*) AS bars
FROM ($current_bars)
WHERE isfinite(close) AND close > 0
GROUP BY 1, 2
