-- The dataset's numeric features, one row per player and feature.
SELECT user_id, is_churned,
    unnest(['level', 'donate_total', 'age', 'days_between_reg_fl', 'days_between_fl_df', 'has_return_date',
        'has_phone_number']) AS feature,
    unnest([level, donate_total, age, days_between_reg_fl, days_between_fl_df, has_return_date,
        has_phone_number]) AS value
FROM {{player_attributes}}
UNION ALL BY NAME
SELECT * FROM {{weekly_means}}
