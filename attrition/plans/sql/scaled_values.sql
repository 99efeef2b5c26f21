WITH features AS {{model_values}},
ranges AS (
    SELECT feature, min(value) AS low, max(value) AS high FROM features WHERE is_churned IS NOT NULL GROUP BY ALL
)
SELECT user_id, is_churned, feature, measure, span, if(low < high, (value - low) / (high - low), 0) AS value
FROM features LEFT JOIN ranges USING (feature)
