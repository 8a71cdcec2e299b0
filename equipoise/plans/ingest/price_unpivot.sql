-- One close per download, date and ticker.
WITH grids AS (
    SELECT file_id,
           [string_split(line, ',') FOR line IN regexp_split_to_array(body, '\r?\n')] AS grid
    FROM price_files
), lines AS (
    SELECT file_id, grid[1] AS fields, grid[2] AS tickers,
           unnest(grid) AS line, generate_subscripts(grid, 1) AS line_number
    FROM grids
), cells AS (
    SELECT file_id, line_number, try_cast(line[1] AS DATE) AS trade_date,
           unnest(fields) AS field, unnest(tickers) AS ticker, unnest(line) AS cell,
           generate_subscripts(line, 1) AS column_number
    FROM lines
    WHERE line_number > 2 AND len(line) = len(fields)
      AND regexp_full_match(line[1], '\d{4}-\d\d-\d\d')
)
SELECT file_id, trade_date, ticker,
       last(try_cast(cell AS DOUBLE) ORDER BY line_number, column_number) AS close
FROM cells
WHERE field = 'Close' AND ticker <> '' AND trade_date IS NOT NULL
  AND regexp_full_match(cell, '[-+0-9.eE]+') AND isfinite(try_cast(cell AS DOUBLE))
GROUP BY ALL
