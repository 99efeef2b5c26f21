WITH features AS {{evidence_values}},
placed AS (
    SELECT f.*, bin FROM features f JOIN {{monotonic_bin_edges}} e
        ON e.feature = f.feature AND value <= upper_edge AND (value > lower_edge OR (bin = 1 AND value = lower_edge))
    UNION ALL
    SELECT *, dense_rank() OVER (PARTITION BY feature ORDER BY category, value)
    FROM features WHERE NOT is_numeric AND (category IS NOT NULL OR value IS NOT NULL)
    UNION ALL
    SELECT *, 0 FROM features WHERE category IS NULL AND value IS NULL
),
counted AS (
    SELECT feature, is_numeric, bin::INT AS bin, category, min(value) AS min_value, max(value) AS max_value,
        count(*) AS row_count, count(*) FILTER (is_churned = 1) AS event, avg(is_churned) AS event_rate,
        count(*) FILTER (is_churned = 0) AS nonevent, avg(1 - is_churned) AS non_event_rate
    FROM placed GROUP BY ALL
),
shares AS (
    SELECT *, event / nullif(sum(event) OVER (PARTITION BY feature), 0) AS dist_event,
        nonevent / nullif(sum(nonevent) OVER (PARTITION BY feature), 0) AS dist_non_event
    FROM counted
),
weighed AS (SELECT *, ln(if(event > 0 AND nonevent > 0, dist_event / dist_non_event, 1)) AS woe FROM shares)
SELECT *, coalesce(sum((dist_event - dist_non_event) * woe) OVER (PARTITION BY feature), 0) AS iv FROM weighed
