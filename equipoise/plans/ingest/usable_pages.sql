-- Every usable page with its distinct tickers.
WITH page_rows AS (
    SELECT page_id, url, fetched_at,
           regexp_extract_all(
               regexp_extract(html, '(?is)<table(?:\s[^>]*)?>(.*?)</table\s*>', 1),
               '(?is)<tr(?:\s[^>]*)?>(.*?)</tr\s*>', 1) AS table_rows
    FROM universe_pages
    WHERE http_status = 200
), page_cells AS (
    SELECT *, [
               [trim(regexp_replace(cell, '<[^>]*>', '', 'g'), E' \t\r\n')
                FOR cell IN regexp_extract_all(tr, '(?is)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]\s*>', 1)]
               FOR tr IN table_rows] AS texts
    FROM page_rows
), page_headers AS (
    SELECT *, list_position(texts[1], 'Symbol') AS symbol_column FROM page_cells
)
SELECT page_id, url, fetched_at,
       list_distinct([replace(tr[symbol_column], '.', '-')
                      FOR tr IN texts[2:] IF tr[symbol_column] <> '']) AS tickers
FROM page_headers
WHERE symbol_column IS NOT NULL
