-- The market-cap panel.
SELECT * FROM ($carried_caps) SEMI JOIN ($default_dates) USING (date)
