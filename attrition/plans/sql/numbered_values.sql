SELECT user_id, measure, value, anchor - day + 1 AS day_number FROM {{log_values}} JOIN {{anchors}} USING (user_id)
