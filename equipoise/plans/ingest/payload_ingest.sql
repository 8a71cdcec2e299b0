-- Every distinct answer with its status and typed facts.
WITH answers AS (
    SELECT DISTINCT ticker, fetched_at, http_status,
           CASE WHEN http_status = 200 AND json_valid(payload)
                THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM share_payloads
)
SELECT ticker, fetched_at,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN body IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       CASE WHEN json_type(body, '/longName') = 'VARCHAR' THEN body ->> '/longName' END
           AS long_name,
       CASE WHEN json_type(body, '/address/city') = 'VARCHAR' THEN body ->> '/address/city' END
           AS city,
       CASE WHEN json_type(body, '/sharesOutstanding') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (body ->> '/sharesOutstanding')::DOUBLE END AS shares_outstanding,
       CASE WHEN json_type(body, '/fullTimeEmployees') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (body ->> '/fullTimeEmployees')::DOUBLE END AS employees
FROM answers
