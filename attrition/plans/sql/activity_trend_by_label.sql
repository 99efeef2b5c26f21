SELECT measure, try_cast(span AS INT) AS week, is_churned, count(*) AS players, count(value) AS active_players,
    avg(value) AS mean_value, quantile_cont(value, 0.5) AS median_value
FROM {{weekly_means}}
WHERE is_churned IS NOT NULL AND span IN ('1', '2', '3', '4')
GROUP BY ALL
