WITH sample AS {{build_sample}},
first_profiles AS (
    SELECT * FROM {{build_profiles}}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY age NULLS LAST, gender NULLS LAST, has_phone_number) = 1
),
means AS (
    SELECT user_id, measure, span, avg(value) AS value
    FROM {{staged_measures}} JOIN {{weekly_ranges}} ON day_number BETWEEN first_day AND last_day
    GROUP BY ALL
),
cells AS (SELECT user_id, unnest((SELECT list(c) FROM {{mean_columns}} c), recursive := true) FROM sample)
SELECT user_id, is_churned, level, donate_total, first_profiles.* EXCLUDE (user_id),
    list(value ORDER BY measure) FILTER (span = 'less') AS means_less,
    list(value ORDER BY measure) FILTER (span = '1') AS means_1,
    list(value ORDER BY measure) FILTER (span = '2') AS means_2,
    list(value ORDER BY measure) FILTER (span = '3') AS means_3,
    list(value ORDER BY measure) FILTER (span = '4') AS means_4,
    list(value ORDER BY measure) FILTER (span = 'more') AS means_more
FROM sample
JOIN first_profiles USING (user_id)
JOIN cells USING (user_id)
LEFT JOIN means USING (user_id, measure, span)
GROUP BY ALL
