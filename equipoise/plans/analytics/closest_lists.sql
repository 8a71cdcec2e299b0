-- Each list's most similar other list.
WITH entries AS (
    SELECT url, ticker, count(*) OVER (PARTITION BY url) AS size FROM ($universe_from_html)
), best AS (
    SELECT a.url, b.url AS closest_url, count(*) AS shared,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM entries a JOIN entries b ON a.ticker = b.ticker AND a.url <> b.url
    GROUP BY a.url, b.url, a.size, b.size
    QUALIFY row_number() OVER (PARTITION BY a.url ORDER BY similarity DESC, b.url) = 1
)
SELECT url, closest_url, coalesce(shared, 0) AS shared, coalesce(similarity, 0) AS similarity
FROM (SELECT DISTINCT url FROM entries) LEFT JOIN best USING (url)
