SELECT user_id, is_churned,
    ((row_number() OVER (PARTITION BY is_churned ORDER BY user_id) - 1) * 3
        // count(*) OVER (PARTITION BY is_churned))::INT AS fold
FROM raw_sample WHERE is_churned IS NOT NULL
