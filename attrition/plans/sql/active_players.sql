-- The paying players who are active on 2019-10-04, with their means over the week that ends on it.
WITH spend AS (
    SELECT user_id, coalesce(sum(pay_amt), 0) AS donate_total FROM payment_log
    WHERE project_id IN (10, 20, 30) AND log_dt <= '2019-10-04' GROUP BY user_id
),
levels AS (SELECT user_id, max(level) AS level FROM level_snapshots WHERE snap_dt = '2019-10-04' GROUP BY user_id),
logins AS (FROM game_events WHERE event_type = 'login' AND event_ts::DATE BETWEEN '2019-09-05' AND '2019-10-04'),
cells AS (
    SELECT *, unnest((SELECT list(measure) FROM {{measure_names}})) AS measure
    FROM levels JOIN spend USING (user_id) SEMI JOIN logins USING (user_id)
    WHERE level BETWEEN 1 AND 100 AND user_id IN (SELECT user_id FROM accounts WHERE project_id = 1234)
),
means AS (
    SELECT user_id, measure, avg(value) AS value FROM {{daily_measures}}
    WHERE log_dt BETWEEN '2019-09-28' AND '2019-10-04' GROUP BY ALL
)
SELECT user_id::VARCHAR AS user_id, level, donate_total, list(value ORDER BY measure) AS means_1
FROM cells LEFT JOIN means USING (user_id, measure)
GROUP BY ALL
