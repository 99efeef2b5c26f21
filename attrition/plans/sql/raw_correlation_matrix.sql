WITH variables AS (
    SELECT user_id, feature, value FROM {{numeric_values}} WHERE is_churned IS NOT NULL
    UNION ALL SELECT user_id, 'is_churned', is_churned FROM raw_sample WHERE is_churned IS NOT NULL
),
pairs AS (
    SELECT a.feature AS column_a, b.feature AS column_b,
        if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM variables a JOIN variables b USING (user_id)
)
SELECT column_a, column_b, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs
GROUP BY ALL
