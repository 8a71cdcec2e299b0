-- The members of the last date that has any.
SELECT * FROM ($ranked_panel) WHERE rank <= 100 QUALIFY date = max(date) OVER ()
