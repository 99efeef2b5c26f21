SELECT source, count(user_id) AS row_count,
    count(user_id) - count(day) AS bad_date_rows,
    count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM raw_sample)) AS unknown_player_rows,
    count(day) - count(DISTINCT (user_id, day)) FILTER (day IS NOT NULL) AS repeated_day_rows,
    min(day) AS first_dt, max(day) AS last_dt
FROM (SELECT unnest(['raw_payments', 'raw_logins', 'raw_sessions', 'raw_shop', 'raw_friction']) AS source)
LEFT JOIN {{log_rows}} USING (source)
GROUP BY source
