WITH correlations AS (
    SELECT feature, corr(value, is_churned) AS r
    FROM {{model_values}} WHERE is_churned IS NOT NULL
    GROUP BY feature HAVING min(value) < max(value) AND min(is_churned) < max(is_churned)
)
SELECT feature, r, abs(r) AS score, (row_number() OVER (ORDER BY abs(r) DESC, feature))::INT AS rank
FROM correlations WHERE abs(r) > 0.01
