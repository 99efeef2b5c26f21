WITH steps(step, action, first_day, end_day) AS (
    VALUES (1, 'create', NULL, NULL), (2, 'append', '2019-01-01', '2019-09-01'),
        (3, 'append', '2019-01-01', '2019-10-01'), (4, 'create', '2019-01-01', '2019-10-01'),
        (5, 'truncate', NULL, NULL), (6, 'append', '-infinity', 'infinity')
)
SELECT step, action, count(user_id) AS row_count, count(DISTINCT user_id) AS user_count,
    coalesce(sum(pay_amt), 0) AS pay_total
FROM steps LEFT JOIN {{daily_payments}} ON log_dt >= first_day::DATE AND log_dt < end_day::DATE
GROUP BY ALL
