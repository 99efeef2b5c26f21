WITH cells AS (
    SELECT is_churned, feature, if(span IS NULL AND feature <> 'donate_total', 'int', 'double') AS data_type,
        value IS NOT NULL AS filled FROM {{numeric_values}}
    UNION ALL SELECT is_churned, feature, 'string', category IS NOT NULL FROM {{text_values}}
    UNION ALL SELECT is_churned, 'user_id', 'string', true FROM raw_sample
    UNION ALL SELECT is_churned, 'is_churned', 'int', true FROM raw_sample WHERE is_churned IS NOT NULL
)
SELECT if(is_churned IS NULL, 'test', 'train') AS dataset, feature AS column_name, data_type, count(*) AS row_count,
    (count(*) OVER (PARTITION BY dataset))::INT AS column_count, count(*) FILTER (filled) AS non_null
FROM cells
GROUP BY dataset, feature, data_type
