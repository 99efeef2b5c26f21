SELECT user_id,
    avg(value) FILTER (measure = 'kd' AND day_number BETWEEN 1 AND 3) AS kd_1,
    avg(value) FILTER (measure = 'kd' AND day_number BETWEEN 1 AND 7) AS kd_2,
    avg(value) FILTER (measure = 'kd' AND day_number BETWEEN 1 AND 14) AS kd_3,
    avg(value) FILTER (measure = 'kd' AND day_number BETWEEN 1 AND 28) AS kd_4,
    avg(value) FILTER (measure = 'win_rate' AND day_number BETWEEN 1 AND 3) AS win_rate_1,
    avg(value) FILTER (measure = 'win_rate' AND day_number BETWEEN 1 AND 7) AS win_rate_2,
    avg(value) FILTER (measure = 'win_rate' AND day_number BETWEEN 1 AND 14) AS win_rate_3,
    avg(value) FILTER (measure = 'win_rate' AND day_number BETWEEN 1 AND 28) AS win_rate_4,
    avg(value) FILTER (measure = 'leavings_rate' AND day_number BETWEEN 1 AND 3) AS leavings_rate_1,
    avg(value) FILTER (measure = 'leavings_rate' AND day_number BETWEEN 1 AND 7) AS leavings_rate_2,
    avg(value) FILTER (measure = 'leavings_rate' AND day_number BETWEEN 1 AND 14) AS leavings_rate_3,
    avg(value) FILTER (measure = 'leavings_rate' AND day_number BETWEEN 1 AND 28) AS leavings_rate_4,
    avg(value) FILTER (measure = 'session_player' AND day_number BETWEEN 1 AND 3) AS session_player_1,
    avg(value) FILTER (measure = 'session_player' AND day_number BETWEEN 1 AND 7) AS session_player_2,
    avg(value) FILTER (measure = 'session_player' AND day_number BETWEEN 1 AND 14) AS session_player_3,
    avg(value) FILTER (measure = 'session_player' AND day_number BETWEEN 1 AND 28) AS session_player_4
FROM raw_sample LEFT JOIN {{numbered_values}} USING (user_id)
GROUP BY user_id
