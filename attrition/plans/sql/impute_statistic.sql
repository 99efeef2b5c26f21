SELECT line_no, user_id,
    coalesce(age, quantile_cont(age::DOUBLE, 0.5) OVER ()) AS age_by_median,
    coalesce(age, avg(age) OVER ()) AS age_by_mean,
    coalesce(age, (SELECT age FROM raw_profiles GROUP BY age ORDER BY count(age) DESC, age LIMIT 1)) AS age_by_mode,
    coalesce(gender, (SELECT gender FROM raw_profiles GROUP BY gender ORDER BY count(gender) DESC, gender LIMIT 1))
        AS gender_by_mode
FROM raw_profiles
