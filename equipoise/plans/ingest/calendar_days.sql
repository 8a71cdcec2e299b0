-- The dates that each valid request asks for.
WITH ranges AS (
    SELECT run_id, [
               CASE WHEN typed IS NULL THEN submitted_at::DATE
                    WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d') AND typed > '0001'
                    THEN try_cast(typed AS DATE) END
               FOR typed IN [start_arg, end_arg]] AS ends
    FROM run_requests
)
SELECT run_id, unnest(generate_series(ends[1], ends[2], INTERVAL 1 DAY))::DATE AS date
FROM ranges
