WITH classes AS (SELECT is_churned, count(*) AS rows_before FROM raw_sample WHERE is_churned IS NOT NULL GROUP BY ALL),
added AS (
    SELECT *, if(rows_before > 1, greatest(0, 3 * max(rows_before) OVER () // 10 - rows_before), 0) AS rows_added
    FROM classes
)
SELECT *, rows_before + rows_added AS rows_after, rows_before / sum(rows_before) OVER () AS share_before,
    (rows_before + rows_added) / sum(rows_before + rows_added) OVER () AS share_after
FROM added
