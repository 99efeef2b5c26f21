-- Every feature after its cleaning rule but before the last nulls are filled, beside its raw value.
WITH players AS {{player_attributes}},
usual AS (
    SELECT gender FROM players WHERE is_churned IS NOT NULL GROUP BY gender ORDER BY count(gender) DESC, gender LIMIT 1
)
SELECT user_id, is_churned, feature, measure, span, value AS raw, CASE
    WHEN feature = 'days_between_reg_fl' THEN if(value < 0, 0, value)
    WHEN feature = 'days_between_fl_df' THEN if(value < 0, -1, value)
    WHEN fill_value IS NULL THEN value
    WHEN rule = 'default' THEN least(coalesce(value, fill_value), upper_bound)
    WHEN value IS NULL OR value < lower_bound OR value > upper_bound THEN fill_value
    ELSE value END AS value
FROM {{numeric_values}} LEFT JOIN {{fit_cleaning_statistics}} ON column_name = feature
UNION ALL BY NAME
SELECT user_id, is_churned, 'gender' AS feature,
    CASE if(gender IN ('M', 'F'), gender, (FROM usual)) WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS value
FROM players
UNION ALL BY NAME
SELECT user_id, is_churned, 'type_' || lower(audience) AS feature,
    (coalesce(core_type_nm, 'Other') = audience)::INT AS value
FROM (SELECT *, unnest(['Core', 'Returns', 'Mantle', 'Other']) AS audience FROM players)
