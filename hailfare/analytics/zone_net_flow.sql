WITH hours AS (
    SELECT locationid, hour_start,
        count(*) FILTER (NOT arrives) AS departures, count(*) FILTER (arrives) AS arrivals
    FROM (
        SELECT pulocationid AS locationid, hour_start, false AS arrives FROM trips
        UNION ALL SELECT dolocationid, date_trunc('hour', dropoff_time), true FROM trips
    ) WHERE locationid IS NOT NULL GROUP BY 1, 2
)
SELECT *, arrivals - departures AS net_flow,
    CAST(sum(arrivals - departures) OVER (
        PARTITION BY locationid, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT)
        AS day_balance
FROM hours
