-- Every daily measure of every player, one per row.
SELECT 'payments' AS table_name, log_dt, user_id, unnest(['pay_amt', 'trans_amt']) AS measure,
    unnest([pay_amt, trans_amt]) AS value FROM {{daily_payments}}
UNION ALL SELECT 'reports', log_dt, user_id, 'reports_amt', reports_amt FROM {{daily_reports}}
UNION ALL SELECT 'abusers', log_dt, user_id, 'sess_with_abusers_amt', sess_with_abusers_amt
    FROM {{daily_abuser_sessions}}
UNION ALL SELECT 'logins', log_dt, user_id, unnest(['disconnect_amt', 'session_amt']),
    unnest([disconnect_amt, session_amt]) FROM {{daily_logins}}
UNION ALL SELECT 'pings', log_dt, user_id, 'avg_min_ping', avg_min_ping FROM {{daily_pings}}
UNION ALL SELECT 'sessions', log_dt, user_id, unnest(['kd', 'win_rate', 'leavings_rate', 'session_player']),
    unnest([kd, win_rate, leavings_rate, session_player]) FROM {{daily_sessions}}
UNION ALL SELECT 'shop', log_dt, user_id, unnest(['silver_spent', 'gold_spent']),
    unnest([silver_spent, gold_spent]) FROM {{daily_shop}}
