-- Sets of symbols connected by renames.
WITH RECURSIVE renames AS (
    FROM corporate_actions WHERE kind = 'rename' AND new_ticker IS NOT NULL
), links AS (
    SELECT ticker AS a, new_ticker AS b FROM renames UNION SELECT new_ticker, ticker FROM renames
), reach AS (
    SELECT a AS ticker, a AS reached FROM links
    UNION
    SELECT ticker, b FROM reach JOIN links ON a = reached
), labels AS (
    SELECT ticker, min(reached) AS lineage, count(*) AS symbols FROM reach GROUP BY ticker
), latest AS (
    SELECT lineage, last(new_ticker ORDER BY ex_date NULLS FIRST, action_id) AS current_ticker
    FROM labels JOIN renames USING (ticker)
    GROUP BY lineage
)
SELECT ticker, lineage, symbols, current_ticker FROM labels JOIN latest USING (lineage)
