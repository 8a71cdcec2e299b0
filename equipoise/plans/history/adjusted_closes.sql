-- Closes and volumes restated for all later splits.
SELECT b.ticker, trade_date, coalesce(product(amount), 1) AS factor,
       close / factor AS adjusted_close, volume * factor AS adjusted_volume
FROM ($current_bars) b
LEFT JOIN (FROM ($counted_actions) WHERE kind = 'split') a
  ON a.ticker = b.ticker AND ex_date > trade_date
WHERE isfinite(close)
GROUP BY b.ticker, trade_date, close, volume
