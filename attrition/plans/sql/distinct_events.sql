SELECT DISTINCT ON (event_id) event_ts::DATE AS log_dt, * FROM game_events WHERE user_id IS NOT NULL
