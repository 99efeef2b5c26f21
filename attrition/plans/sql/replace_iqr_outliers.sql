WITH quartiles AS (
    SELECT *, (SELECT quantile_cont(level::DOUBLE, [0.25, 0.5, 0.75]) FROM raw_sample) AS l,
        (SELECT quantile_cont(donate_total, [0.25, 0.5, 0.75]) FROM raw_sample) AS d
    FROM raw_sample
),
flagged AS (
    SELECT *, level NOT BETWEEN l[1] - 1.5 * (l[3] - l[1]) AND l[3] + 1.5 * (l[3] - l[1]) AS level_replaced,
        donate_total NOT BETWEEN d[1] - 1.5 * (d[3] - d[1]) AND d[3] + 1.5 * (d[3] - d[1]) AS donate_total_replaced
    FROM quartiles
)
SELECT user_id, if(level_replaced, l[2], level) AS level, if(donate_total_replaced, d[2], donate_total) AS donate_total,
    level_replaced, donate_total_replaced
FROM flagged
