-- The dates of a complete store that have a level.
SELECT date, value, base_rows, members FROM ($store_overview) WHERE value IS NOT NULL
