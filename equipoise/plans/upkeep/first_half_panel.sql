-- The panel through June, from the rows fetched before July.
WITH price_bars AS (FROM main.price_bars WHERE fetched_at < TIMESTAMP '2024-07-01'),
     universe_pages AS (FROM main.universe_pages WHERE fetched_at < TIMESTAMP '2024-07-01'),
     share_payloads AS (FROM main.share_payloads WHERE fetched_at < TIMESTAMP '2024-07-01')
SELECT * FROM ($ranked_panel) WHERE date <= DATE '2024-06-30'
