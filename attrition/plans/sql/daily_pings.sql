SELECT log_dt, user_id, avg(list_min([ping FOR ping IN server_pings IF ping >= 0])) AS avg_min_ping
FROM {{distinct_events}} WHERE event_type = 'ping'
GROUP BY ALL
