-- One row per sampled player, measure and range, also where there is no value.
WITH means AS (
    SELECT user_id, measure, span, avg(value) AS value
    FROM {{numbered_values}} JOIN {{weekly_ranges}} ON day_number BETWEEN first_day AND last_day
    GROUP BY ALL
),
cells AS (
    SELECT user_id, is_churned, unnest((SELECT list(c) FROM {{mean_columns}} c), recursive := true) FROM raw_sample
)
SELECT user_id, is_churned, measure || '_' || span AS feature, measure, span, value
FROM cells LEFT JOIN means USING (user_id, measure, span)
