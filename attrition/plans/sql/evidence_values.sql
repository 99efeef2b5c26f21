-- The features of the labelled players who have a profile, and whether each is binned by its values' order.
WITH features AS (
    FROM (FROM {{numeric_values}} UNION ALL BY NAME FROM {{text_values}})
    WHERE is_churned IS NOT NULL AND user_id IN (SELECT user_id FROM raw_profiles)
),
kinds AS (
    SELECT feature, count(DISTINCT value) + max((value IS NULL)::INT) > 2 AS is_numeric FROM features GROUP BY ALL
)
SELECT feature, value, category, is_churned, is_numeric FROM features JOIN kinds USING (feature)
