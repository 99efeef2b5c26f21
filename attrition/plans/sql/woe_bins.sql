SELECT feature, if(is_numeric, 'numeric', 'categorical') AS kind, * EXCLUDE (feature, is_numeric) FROM {{evidence_bins}}
