SELECT * EXCLUDE (is_numeric, min_value) RENAME (max_value AS value) FROM {{evidence_bins}} WHERE NOT is_numeric
