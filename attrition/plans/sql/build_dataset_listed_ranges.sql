SELECT line_no, * EXCLUDE (line_no, login_last_dt, means_less, means_more)
FROM raw_sample JOIN raw_profiles USING (user_id) JOIN {{packed_weekly_means}} USING (user_id)
