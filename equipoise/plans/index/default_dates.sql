-- The calendar that jobs cover by default.
SELECT unnest(generate_series(DATE '2024-01-02', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS date
