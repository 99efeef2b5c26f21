SELECT c.user_id::VARCHAR AS user_id, is_churned, login_last_dt, level, donate_total
FROM {{spend_to_anchor}} c
JOIN {{daily_max_level}} l ON l.user_id = c.user_id AND snap_dt = login_last_dt
WHERE level BETWEEN 1 AND 100 AND payment_count > 0
