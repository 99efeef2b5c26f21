WITH counted AS (SELECT *, count(*) OVER (PARTITION BY measure, value) AS copies FROM {{log_values}})
SELECT measure, count(value) AS value_count, avg(value) AS mean, first(value ORDER BY copies DESC, value) AS mode,
    quantile_cont(value, 0.05) AS q05, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.95) AS q95
FROM {{measure_names}} LEFT JOIN counted USING (measure)
GROUP BY measure
