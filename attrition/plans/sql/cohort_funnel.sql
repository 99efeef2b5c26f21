SELECT login_last_dt, is_churned, count(*) AS labelled, count(level) AS with_level,
    count(*) FILTER (level BETWEEN 1 AND 100) AS in_level_range,
    count(*) FILTER (level BETWEEN 1 AND 100 AND payment_count > 0) AS with_payment
FROM {{spend_to_anchor}} c
LEFT JOIN {{daily_max_level}} l ON l.user_id = c.user_id AND snap_dt = login_last_dt
GROUP BY ALL
