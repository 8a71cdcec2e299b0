-- Every page against every rule and every blocked site.
WITH rules(action, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), sites AS (
    SELECT site || '.example.' || ending AS host
    FROM unnest(['ads-track', 'adult-x', 'casino-win', 'cheap-pills', 'free-bets', 'spam-farm']) s(site),
         unnest(['com', 'net', 'org']) e(ending)
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule,
       coalesce(action, if(s.host IS NULL, 'allow', 'block')) AS verdict, s.host AS listed_site
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
LEFT JOIN sites s
    ON ends_with('.' || regexp_replace(u.host, '(?s)^.*@|\.?(:[0-9]*)?\z', '', 'g'), '.' || s.host)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
