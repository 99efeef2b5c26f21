WITH variables AS (
    SELECT user_id, feature, value FROM {{model_values}} WHERE is_churned IS NOT NULL
    UNION ALL SELECT user_id, 'is_churned', is_churned FROM raw_sample WHERE is_churned IS NOT NULL
)
SELECT a.feature AS column_a, b.feature AS column_b,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r
FROM variables a JOIN variables b USING (user_id)
GROUP BY ALL
