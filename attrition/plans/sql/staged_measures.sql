-- Every measure of the seven staged daily tables, one per row.
SELECT table_name, log_dt, s.user_id, measure, value, login_last_dt - log_dt + 1 AS day_number
FROM {{daily_measures}} m JOIN {{build_sample}} s ON s.user_id = m.user_id::VARCHAR
WHERE log_dt >= '2019-01-01' AND log_dt < '2019-10-01'
