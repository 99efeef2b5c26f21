-- The dataset's text features, one row per player and feature.
SELECT user_id, is_churned, unnest(['gender', 'core_type_nm']) AS feature, unnest([gender, core_type_nm]) AS category
FROM {{player_attributes}}
