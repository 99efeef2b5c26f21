SELECT * FROM {{build_dataset}} ORDER BY user_id LIMIT 5
