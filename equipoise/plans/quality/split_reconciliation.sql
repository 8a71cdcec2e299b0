-- Splits as announced, beside the jumps in price and share count that they should cause.
WITH counts AS (
    SELECT ticker, fetched_at::DATE AS counted_on, arg_max(shares_outstanding, fetched_at) AS shares
    FROM ($payload_ingest)
    WHERE shares_outstanding <> 0
    GROUP BY 1, 2
), jumps AS (
    SELECT ticker, previous_date, trade_date, split_factor AS price_expected,
           split_factor / (1 + total_return) AS price_ratio
    FROM ($total_returns)
), notices AS (
    SELECT ticker, ex_date, if(isfinite(amount) AND amount > 0, amount, NULL) AS split_factor
    FROM corporate_actions
    WHERE kind = 'split'
    QUALIFY row_number() OVER (PARTITION BY ticker, ex_date ORDER BY action_id DESC) = 1
), events AS (
    SELECT *, true AS is_announced FROM notices
    UNION ALL
    SELECT ticker, trade_date, NULL, false FROM jumps
    WHERE price_expected = 1 AND price_ratio NOT BETWEEN 1 / 1.3 AND 1.3
), compared AS (
    SELECT e.*, price_ratio, later.shares / earlier.shares AS share_ratio,
           price_ratio / price_expected AS price_fit,
           share_ratio / (SELECT product(n.split_factor) FROM notices n
                          WHERE n.ticker = e.ticker AND n.ex_date > earlier.counted_on
                            AND n.ex_date <= later.counted_on) AS share_fit
    FROM events e
    LEFT JOIN jumps j ON j.ticker = e.ticker AND ex_date > previous_date AND ex_date <= trade_date
    ASOF LEFT JOIN counts earlier ON earlier.ticker = e.ticker AND ex_date > earlier.counted_on
    ASOF LEFT JOIN counts later ON later.ticker = e.ticker AND ex_date <= later.counted_on
), judged AS (
    SELECT *, [if(abs(fit - 1) > 0.15, false, abs(ln(fit)) <= abs(ln(fit * split_factor)))
               FOR fit IN [price_fit, share_fit]] AS borne_out
    FROM compared
)
SELECT ticker, ex_date, split_factor, price_ratio, share_ratio,
       CASE WHEN NOT is_announced THEN 'unreported'
            WHEN ex_date IS NULL OR split_factor IS NULL THEN 'void'
            WHEN borne_out[1] AND borne_out[2] THEN 'confirmed'
            WHEN NOT borne_out[1] OR NOT borne_out[2] THEN 'contradicted'
            ELSE 'unverified' END AS status
FROM judged
WHERE is_announced OR abs(price_ratio / share_ratio - 1) <= 0.15
