-- Members that stay while they rank 120 or better.
WITH days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS step, list(ticker ORDER BY rank) AS by_rank
    FROM ($ranked_panel)
    GROUP BY date
), seats AS (
    WITH RECURSIVE chosen AS (
        SELECT 0::BIGINT AS step, []::VARCHAR[] AS members, []::VARCHAR[] AS earlier
        UNION ALL
        SELECT step, (stayers || [t FOR t IN by_rank IF NOT list_contains(stayers, t)])[:100],
               members
        FROM (SELECT d.step, by_rank, c.members,
                     [t FOR t IN by_rank[:120] IF list_contains(c.members, t)] AS stayers
              FROM chosen c JOIN days d ON d.step = c.step + 1)
    )
    SELECT step, unnest(members) AS ticker, earlier FROM chosen
)
SELECT date, ticker, list_position(by_rank, ticker) AS rank,
       NOT list_contains(earlier, ticker) AS is_new
FROM seats JOIN days USING (step)
