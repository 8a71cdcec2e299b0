-- Return, range and additions by week, month, quarter and year.
WITH levels AS ($index_values), entries AS (FROM ($member_moves) WHERE action = 'enter'),
periods AS (
    SELECT period, date_trunc(period, date)::DATE AS period_start,
           arg_min(value, date) AS first_value, arg_max(value, date) AS last_value,
           max(value) AS high_value, min(value) AS low_value
    FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS period FROM levels)
    GROUP BY 1, 2
)
SELECT period, period_start, last_value, high_value, low_value,
       (last_value / nullif(coalesce(earlier.value, first_value), 0) - 1) * 100 AS pct_return,
       (SELECT count(*) FROM entries e WHERE date_trunc(period, e.date) = period_start) AS additions
FROM periods ASOF LEFT JOIN levels earlier ON period_start > earlier.date
