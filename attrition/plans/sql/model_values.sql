-- The cleaned features that models may use, one row per player and feature.
SELECT * REPLACE (coalesce(value, 0) AS value) FROM {{ruled_values}} WHERE span IS DISTINCT FROM 'less'
