SELECT user_id, is_churned, try_cast(login_last_dt AS DATE) AS anchor
FROM raw_sample
WHERE regexp_full_match(login_last_dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND login_last_dt >= '0001'
