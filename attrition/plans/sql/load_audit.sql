SELECT 'accounts' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS user_count FROM accounts
UNION ALL SELECT 'level_snapshots', count(*), count(DISTINCT user_id) FROM level_snapshots
UNION ALL SELECT 'payment_log', count(*), count(DISTINCT user_id) FROM payment_log
UNION ALL SELECT 'personal_data', count(*), count(DISTINCT user_id) FROM personal_data
UNION ALL SELECT 'game_events', count(*), count(DISTINCT user_id) FROM game_events
UNION ALL SELECT 'raw_sample', count(*), count(DISTINCT user_id) FROM raw_sample
UNION ALL SELECT 'raw_profiles', count(*), count(DISTINCT user_id) FROM raw_profiles
UNION ALL SELECT 'raw_payments', count(*), count(DISTINCT user_id) FROM raw_payments
UNION ALL SELECT 'raw_logins', count(*), count(DISTINCT user_id) FROM raw_logins
UNION ALL SELECT 'raw_sessions', count(*), count(DISTINCT user_id) FROM raw_sessions
UNION ALL SELECT 'raw_shop', count(*), count(DISTINCT user_id) FROM raw_shop
UNION ALL SELECT 'raw_friction', count(*), count(DISTINCT user_id) FROM raw_friction
