-- The rows of the five logs together, with their date where it is readable.
SELECT *, CASE WHEN regexp_full_match(log_dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND log_dt >= '0001'
    THEN try_cast(log_dt AS DATE) END AS day
FROM (
    SELECT 'raw_payments' AS source, * FROM raw_payments
    UNION ALL BY NAME SELECT 'raw_logins' AS source, * FROM raw_logins
    UNION ALL BY NAME SELECT 'raw_sessions' AS source, * FROM raw_sessions
    UNION ALL BY NAME SELECT 'raw_friction' AS source, * FROM raw_friction
    UNION ALL BY NAME SELECT 'raw_shop' AS source, * REPLACE (
        CASE WHEN regexp_full_match(silver_spent, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(silver_spent AS DOUBLE) END AS silver_spent
    ) FROM raw_shop
)
