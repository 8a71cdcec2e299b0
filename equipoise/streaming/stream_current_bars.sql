-- The maintained table ends up as the latest fetch of every bar.
SELECT * FROM ($current_bars)
