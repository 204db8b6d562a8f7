WITH measured AS (
    SELECT *, avg(pickups) OVER (PARTITION BY dayofweek(hour_start), hour(hour_start)) AS usual
    FROM true_hours WHERE is_delivered AND celsius IS NOT NULL
)
SELECT CAST(floor(celsius / 5) * 5 AS BIGINT) AS band_start, count(*) AS hour_count,
    CAST(sum(pickups) AS BIGINT) AS trip_count, sum(usual) AS usual_trips,
    trip_count / nullif(usual_trips, 0) AS lift
FROM measured GROUP BY 1
