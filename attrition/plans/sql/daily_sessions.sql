SELECT log_dt, user_id,
    coalesce(sum(kills), 0) / nullif(sum(deaths), 0) AS kd,
    count(*) FILTER (outcome = 'win') / count(*) AS win_rate,
    count(*) FILTER (outcome = 'left') / count(*) AS leavings_rate,
    coalesce(sum(duration_s), 0)::DOUBLE AS session_player
FROM {{distinct_events}} WHERE event_type = 'match'
GROUP BY ALL
