WITH RECURSIVE points AS (
    SELECT *, {pickup: pickup_time, dropoff: dropoff_time, vendor: vendorid} AS id FROM trips
),
links AS (
    SELECT a.id AS a, b.id AS b
    FROM points a JOIN points b USING (vendorid, pulocationid, dolocationid, trip_distance)
    WHERE a.id <> b.id
        AND abs(date_diff('second', a.pickup_time, b.pickup_time)) <= 15
        AND abs(date_diff('second', a.dropoff_time, b.dropoff_time)) <= 15
),
reach AS (
    SELECT a, b FROM links
    UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a.vendor AS vendorid, a.pickup AS pickup_time, a.dropoff AS dropoff_time,
    min(b).pickup AS group_pickup_time, min(b).dropoff AS group_dropoff_time,
    count(*) AS group_size
FROM reach GROUP BY a
