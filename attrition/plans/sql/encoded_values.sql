-- The weight of evidence of every feature of every player, one per row.
WITH bins AS {{evidence_bins}}
SELECT user_id, is_churned, f.feature, measure, span, coalesce(arg_min(woe, bin), 0) AS value
FROM (FROM {{numeric_values}} UNION ALL BY NAME FROM {{text_values}}) f
LEFT JOIN bins b ON b.feature = f.feature
    AND (f.value <= max_value OR f.category = b.category OR (bin = 0 AND f.value IS NULL AND f.category IS NULL))
GROUP BY ALL
