SELECT unnest([
    'pay_amt', 'trans_amt', 'disconnect_amt', 'session_amt', 'kd', 'win_rate', 'leavings_rate', 'session_player',
    'silver_spent', 'gold_spent', 'reports_amt', 'sess_with_abusers_amt', 'avg_min_ping'
]) AS measure
