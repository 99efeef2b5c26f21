SELECT user_id, 1 AS is_churned, login_last_ts::DATE AS login_last_dt
FROM accounts
WHERE project_id = 1234 AND login_last_ts >= '2019-09-01' AND login_last_ts < '2019-10-01'
UNION ALL
SELECT user_id, 0,
    DATE '2019-09-01' + floor(29 * (('0x' || md5('42:' || user_id)[:8])::BIGINT / 4294967296) + 0.5)::INT
FROM accounts
WHERE project_id = 1234 AND login_first_ts < '2019-08-02' AND login_last_ts > '2019-10-31'
