-- The newest fetch of each close; a stored one wins a tie.
WITH fetches AS (
    SELECT trade_date, ticker, close, fetched_at, NULL AS file_id FROM ($current_bars)
    UNION ALL
    SELECT trade_date, ticker, close, fetched_at, file_id
    FROM ($price_unpivot) JOIN price_files USING (file_id)
)
SELECT trade_date, ticker, close, fetched_at,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN bool_or(file_id IS NULL) OVER same_close THEN 'updated'
            ELSE 'inserted' END AS action
FROM fetches
WINDOW same_close AS (PARTITION BY trade_date, ticker)
QUALIFY row_number() OVER (same_close ORDER BY fetched_at DESC, file_id DESC NULLS FIRST) = 1
