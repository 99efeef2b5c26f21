SELECT * EXCLUDE (is_numeric, category) FROM {{evidence_bins}} WHERE is_numeric
