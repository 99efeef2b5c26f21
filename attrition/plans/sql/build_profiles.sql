WITH details AS (
    SELECT *, CASE WHEN regexp_full_match(birth_date, '[0-9]{8}') AND birth_date >= '0001'
        THEN try_cast(birth_date[:4] || '-' || birth_date[5:6] || '-' || birth_date[7:] AS DATE) END AS born
    FROM {{latest_personal_record}}
)
SELECT s.user_id, floor((DATE '2019-12-01' - born) / 365)::INT AS age, gender, reg_country_name,
    coalesce(login_first_ts::DATE - register_ts::DATE, -1)::INT AS days_between_reg_fl,
    coalesce(donate_first_ts::DATE - login_first_ts::DATE, -1)::INT AS days_between_fl_df,
    (return_ts IS NOT NULL)::INT AS has_return_date,
    CASE WHEN phone = '' THEN 0 ELSE 1 END AS has_phone_number
FROM {{build_sample}} s
JOIN accounts a ON a.user_id::VARCHAR = s.user_id AND project_id = 1234
LEFT JOIN details d ON d.user_id = a.user_id
