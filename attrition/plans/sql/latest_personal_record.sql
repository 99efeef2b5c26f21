SELECT * FROM personal_data
QUALIFY rank() OVER (PARTITION BY user_id ORDER BY created DESC NULLS FIRST) = 1
