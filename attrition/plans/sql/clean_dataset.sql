SELECT user_id, is_churned,
    max(value) FILTER (feature = 'level') AS level,
    max(value) FILTER (feature = 'donate_total') AS donate_total,
    max(value) FILTER (feature = 'age') AS age,
    max(value) FILTER (feature = 'gender') AS gender,
    max(value) FILTER (feature = 'days_between_reg_fl') AS days_between_reg_fl,
    max(value) FILTER (feature = 'days_between_fl_df') AS days_between_fl_df,
    max(value) FILTER (feature = 'has_return_date') AS has_return_date,
    max(value) FILTER (feature = 'has_phone_number') AS has_phone_number,
    max(value) FILTER (feature = 'type_core')::INT AS type_core,
    max(value) FILTER (feature = 'type_returns')::INT AS type_returns,
    max(value) FILTER (feature = 'type_mantle')::INT AS type_mantle,
    max(value) FILTER (feature = 'type_other')::INT AS type_other,
    list(value ORDER BY measure) FILTER (span = 'less') AS means_less,
    list(value ORDER BY measure) FILTER (span = '1') AS means_1,
    list(value ORDER BY measure) FILTER (span = '2') AS means_2,
    list(value ORDER BY measure) FILTER (span = '3') AS means_3,
    list(value ORDER BY measure) FILTER (span = '4') AS means_4,
    list(value ORDER BY measure) FILTER (span = 'more') AS means_more
FROM (SELECT * REPLACE (coalesce(value, 0) AS value) FROM {{ruled_values}})
GROUP BY user_id, is_churned
