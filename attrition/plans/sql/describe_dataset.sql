WITH columns AS (
    SELECT feature, CASE WHEN is_churned IS NOT NULL THEN value END AS value FROM {{numeric_values}}
    UNION ALL SELECT 'is_churned', is_churned FROM raw_sample
)
SELECT feature AS column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM columns
GROUP BY feature
