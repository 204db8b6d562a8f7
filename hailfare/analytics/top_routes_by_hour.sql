WITH ranked AS (
    SELECT pickup_hour, pulocationid, dolocationid, count(*) AS trip_count,
        CAST(row_number() OVER (
            PARTITION BY pickup_hour ORDER BY count(*) DESC, pulocationid, dolocationid) AS INTEGER)
            AS route_rank
    FROM trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY 1, 2, 3
)
SELECT pickup_hour, route_rank, pulocationid, dolocationid, pickup.zone_name AS pickup_zone_name,
    dropoff.zone_name AS dropoff_zone_name, trip_count
FROM ranked
LEFT JOIN taxi_zones pickup ON pickup.locationid = pulocationid
LEFT JOIN taxi_zones dropoff ON dropoff.locationid = dolocationid
WHERE route_rank <= 5
