SELECT DISTINCT source, user_id, is_churned FROM {{log_rows}} JOIN raw_sample USING (user_id)
