SELECT log_dt, user_id,
    coalesce(sum(amount) FILTER (currency = 'silver'), 0)::DOUBLE AS silver_spent,
    coalesce(sum(amount) FILTER (currency = 'gold'), 0)::BIGINT AS gold_spent
FROM {{distinct_events}} WHERE event_type = 'purchase'
GROUP BY ALL
