SELECT snap_dt, user_id, max(level) AS level
FROM level_snapshots
WHERE snap_dt >= '2019-09-01' AND snap_dt < '2019-10-01'
GROUP BY ALL
