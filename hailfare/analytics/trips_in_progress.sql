WITH rides AS (SELECT * FROM trips WHERE dropoff_time > pickup_time),
levels AS (
    SELECT instant, count(*) FILTER (change = 1) AS starts,
        sum(sum(change)) OVER (ORDER BY instant) AS level
    FROM (
        SELECT pickup_time AS instant, 1 AS change FROM rides
        UNION ALL SELECT dropoff_time, -1 FROM rides
        UNION ALL SELECT hour_start, 0 FROM rides
    ) GROUP BY instant
)
SELECT date_trunc('hour', instant) AS hour_start, CAST(sum(starts) AS BIGINT) AS trips_started,
    CAST(max(level) AS BIGINT) AS peak_in_progress,
    first(instant ORDER BY level DESC, instant) AS peak_at
FROM levels GROUP BY 1 HAVING sum(starts) > 0
