WITH stored AS (
    SELECT 'sample' AS table_name, user_id FROM {{build_sample}}
    UNION ALL SELECT 'profiles', user_id FROM {{build_profiles}}
    UNION ALL SELECT table_name, user_id FROM {{staged_measures}} GROUP BY table_name, user_id, log_dt
),
steps(table_name, step) AS (
    VALUES ('sample', 1), ('profiles', 2), ('payments', 3), ('reports', 4), ('abusers', 5),
        ('logins', 6), ('pings', 7), ('sessions', 8), ('shop', 9)
)
SELECT table_name, step, count(user_id) AS row_count, count(DISTINCT user_id) AS user_count,
    count(user_id) AS exported_rows
FROM steps LEFT JOIN stored USING (table_name)
GROUP BY ALL
