SELECT * FROM {{player_attributes}} JOIN {{packed_weekly_means}} USING (user_id)
