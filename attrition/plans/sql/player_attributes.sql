SELECT * EXCLUDE (login_last_dt, line_no)
FROM raw_sample
LEFT JOIN (FROM raw_profiles QUALIFY line_no = min(line_no) OVER (PARTITION BY user_id)) USING (user_id)
