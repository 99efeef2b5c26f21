WITH training AS (
    SELECT feature, value,
        CASE WHEN feature = 'age' THEN 'age' WHEN measure = 'avg_min_ping' THEN 'ping' ELSE 'default' END AS rule
    FROM {{numeric_values}}
    WHERE is_churned IS NOT NULL AND feature NOT LIKE 'days_between%'
),
fills AS (
    SELECT feature,
        if(feature = 'age', round_even(quantile_cont(value, 0.5), 0), quantile_cont(value, 0.5)) AS fill_value
    FROM training GROUP BY feature
)
SELECT feature AS column_name, rule, fill_value,
    CASE rule WHEN 'age' THEN quantile_cont(coalesce(value, fill_value), 0.05) WHEN 'ping' THEN 0 END AS lower_bound,
    CASE WHEN rule <> 'ping' THEN quantile_cont(coalesce(value, fill_value), 0.95) END AS upper_bound
FROM training JOIN fills USING (feature)
GROUP BY feature, rule, fill_value
