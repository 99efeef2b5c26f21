SELECT log_dt, user_id, count(*) AS reports_amt
FROM {{distinct_events}} WHERE event_type = 'report'
GROUP BY ALL
