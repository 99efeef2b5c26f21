WITH raised AS (
    SELECT log_dt, user_id, if(isnan(kd), NULL, kd) AS kd,
        if(session_player IS NULL, NULL,
            greatest(session_player, (SELECT quantile_cont(session_player, 0.05) FROM raw_sessions))) AS seconds
    FROM raw_sessions
)
SELECT log_dt, user_id,
    if(kd IS NULL, NULL, least(kd, (SELECT quantile_cont(kd, 0.95) FROM raised))) AS kd,
    if(seconds IS NULL, NULL, least(seconds, (SELECT quantile_cont(seconds, 0.95) FROM raised))) AS session_player
FROM raised
