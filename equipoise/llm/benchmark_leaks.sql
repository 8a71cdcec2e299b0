-- Every run of a document's words against every window of a benchmark item.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, size, array_to_string(words[start:start + size - 1], ' ') AS run
    FROM (SELECT *, least(len(words), 10) AS size FROM worded WHERE doc_id IS NULL AND words <> []),
         unnest(generate_series(1, len(words) - size + 1)) starts(start)
), ahead AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
               AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start
          FROM worded WHERE doc_id IS NOT NULL)
), runs AS (
    SELECT doc_id, start, size, array_to_string(words[:size], ' ') AS run
    FROM ahead, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
          FROM runs JOIN windows USING (size, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
