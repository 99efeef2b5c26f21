SELECT *, (count(*) FILTER (selected) OVER ())::INT AS selected_count
FROM (
    SELECT feature, if(is_numeric, 'numeric', 'categorical') AS kind, count(*)::INT AS bin_count, max(iv) AS iv,
        max(iv) BETWEEN 0.01 AND 0.8 AS selected
    FROM {{evidence_bins}} GROUP BY feature, is_numeric
)
