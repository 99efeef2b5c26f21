WITH period AS (SELECT (max(anchor) - min(anchor) + 1) // 4 AS d FROM {{anchors}} WHERE is_churned IS NOT NULL),
ranges AS (SELECT d, unnest([1, 2, 3, 4]) AS span, unnest([1, d + 2, 2 * d + 3, 3 * d + 4]) AS first_day FROM period),
means AS (
    SELECT user_id, measure, avg(value) FILTER (span = 1) AS mean_1, avg(value) FILTER (span = 2) AS mean_2,
        avg(value) FILTER (span = 3) AS mean_3, avg(value) FILTER (span = 4) AS mean_4
    FROM {{numbered_values}} JOIN ranges ON day_number BETWEEN first_day AND first_day + d AND first_day <= 4 * d
    GROUP BY ALL
),
packed AS (
    SELECT user_id, list(mean_1 ORDER BY measure) AS means_1, list(mean_2 ORDER BY measure) AS means_2,
        list(mean_3 ORDER BY measure) AS means_3, list(mean_4 ORDER BY measure) AS means_4
    FROM (SELECT user_id, unnest((SELECT list(measure) FROM {{measure_names}})) AS measure FROM raw_sample)
    LEFT JOIN means USING (user_id, measure)
    GROUP BY user_id
)
SELECT user_id, line_no, (SELECT d + 1 FROM period)::INT AS range_days, * EXCLUDE (user_id, line_no, login_last_dt)
FROM raw_sample LEFT JOIN raw_profiles USING (user_id) JOIN packed USING (user_id)
WHERE is_churned IS NOT NULL
