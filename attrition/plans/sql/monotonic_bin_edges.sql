WITH observed AS (
    SELECT feature, value, is_churned, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS position
    FROM {{evidence_values}} WHERE is_numeric AND value IS NOT NULL
),
steps AS (
    SELECT *, unnest(range(n + 1)) AS step
    FROM (SELECT *, unnest(range(2, 21)) AS n FROM (SELECT feature, max(position) AS top FROM observed GROUP BY ALL))
),
edges AS (
    SELECT s.feature, n, step, below.value + (above.value - below.value) * ((step * top % n) / n) AS edge
    FROM steps s
    JOIN observed below ON below.feature = s.feature AND below.position = step * top // n
    JOIN observed above ON above.feature = s.feature AND above.position = (step * top + n - 1) // n
),
candidates AS (
    SELECT feature, n, step AS bin, edge AS upper_edge,
        lag(edge) OVER (PARTITION BY feature, n ORDER BY step) AS lower_edge
    FROM edges QUALIFY step > 0 AND count(DISTINCT edge) OVER (PARTITION BY feature, n) = n + 1
),
rates AS (
    SELECT feature, n, bin, avg(is_churned) FILTER ((value > lower_edge OR bin = 1) AND value <= upper_edge) AS rate
    FROM candidates JOIN observed USING (feature) GROUP BY feature, n, bin
),
accepted AS (
    SELECT feature, n
    FROM (SELECT *, sign(rate - lag(rate) OVER (PARTITION BY feature, n ORDER BY bin)) AS direction FROM rates)
    GROUP BY feature, n HAVING count(rate) < n OR count(DISTINCT direction) = 1
    QUALIFY n = max(n) OVER (PARTITION BY feature)
),
fallback_edges AS (
    SELECT DISTINCT feature, unnest([1, if(step = 0, edge / 2, edge)]) AS edge
    FROM edges WHERE n = 2 AND feature NOT IN (SELECT feature FROM accepted)
)
SELECT feature, bin::INT AS bin, lower_edge, upper_edge, false AS fallback
FROM candidates JOIN accepted USING (feature, n)
UNION ALL
SELECT feature, (row_number() OVER ascending - 1)::INT AS bin, lag(edge) OVER ascending, edge, true
FROM fallback_edges WINDOW ascending AS (PARTITION BY feature ORDER BY edge) QUALIFY bin > 0
