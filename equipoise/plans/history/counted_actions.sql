-- The latest notice of each split and dividend, if its amount is above zero.
SELECT ticker, kind, ex_date, amount
FROM corporate_actions
WHERE kind IN ('split', 'dividend') AND ex_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, kind, ex_date ORDER BY action_id DESC) = 1
    AND isfinite(amount) AND amount > 0
