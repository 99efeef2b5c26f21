WITH seats AS (SELECT log_dt, user_id, match_id FROM {{distinct_events}} WHERE event_type = 'match'),
abusers AS (SELECT target_user_id FROM game_events WHERE event_type = 'report' AND user_id <> target_user_id)
SELECT own.log_dt, own.user_id, count(DISTINCT own.match_id) AS sess_with_abusers_amt
FROM seats own
JOIN seats other ON other.match_id = own.match_id AND other.user_id <> own.user_id
WHERE other.user_id IN (FROM abusers)
GROUP BY ALL
