SELECT log_dt, user_id, count(*) FILTER (end_reason = 'disconnect') AS disconnect_amt, count(*) AS session_amt
FROM {{distinct_events}} WHERE event_type = 'login'
GROUP BY ALL
