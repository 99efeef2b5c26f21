WITH cleaned AS (
    SELECT * REPLACE (coalesce(CASE measure
        WHEN 'pay_amt' THEN ln(1 + if(raw >= 0, raw, NULL))
        WHEN 'avg_min_ping' THEN coalesce(raw, avg(raw) FILTER (is_churned IS NOT NULL) OVER (PARTITION BY feature))
        WHEN 'kd' THEN raw
        ELSE value END, -1) AS value)
    FROM {{ruled_values}}
)
SELECT user_id, is_churned,
    max(value) FILTER (feature = 'level') AS level,
    max(value) FILTER (feature = 'donate_total') AS donate_total,
    max(value) FILTER (feature = 'age') AS age,
    max(value) FILTER (feature = 'gender') AS gender,
    max(value) FILTER (feature = 'days_between_reg_fl') AS days_between_reg_fl,
    max(value) FILTER (feature = 'days_between_fl_df') AS days_between_fl_df,
    max(value) FILTER (feature = 'has_return_date') AS has_return_date,
    max(value) FILTER (feature = 'has_phone_number') AS has_phone_number,
    list(value ORDER BY measure) FILTER (span = 'less') AS means_less,
    list(value ORDER BY measure) FILTER (span = '1') AS means_1,
    list(value ORDER BY measure) FILTER (span = '2') AS means_2,
    list(value ORDER BY measure) FILTER (span = '3') AS means_3,
    list(value ORDER BY measure) FILTER (span = '4') AS means_4,
    list(value ORDER BY measure) FILTER (span = 'more') AS means_more,
    count(*) FILTER (feature = 'avg_min_ping_less' AND raw IS NULL)::INT AS avg_min_ping_less_missing,
    count(*) FILTER (feature = 'avg_min_ping_1' AND raw IS NULL)::INT AS avg_min_ping_1_missing,
    count(*) FILTER (feature = 'avg_min_ping_2' AND raw IS NULL)::INT AS avg_min_ping_2_missing,
    count(*) FILTER (feature = 'avg_min_ping_3' AND raw IS NULL)::INT AS avg_min_ping_3_missing,
    count(*) FILTER (feature = 'avg_min_ping_4' AND raw IS NULL)::INT AS avg_min_ping_4_missing,
    count(*) FILTER (feature = 'avg_min_ping_more' AND raw IS NULL)::INT AS avg_min_ping_more_missing
FROM cleaned
GROUP BY user_id, is_churned
