WITH classed AS (SELECT *, floor(floor(asinh(trip_distance) * 100) / 10) AS length FROM trips),
measured AS (
    SELECT vendorid, pickup_time, dropoff_time, pulocationid, dolocationid, measure, reach, one,
        other, floor(asinh(amount) * 100) AS level
    FROM (
        SELECT *, 'fare' AS measure, 0 AS reach, fare_amount AS amount, length AS one,
            CAST(ratecodeid IS NOT DISTINCT FROM 2 AS BIGINT) AS other
        FROM classed
        UNION ALL SELECT *, 'duration', 0, trip_duration, length, 0 FROM classed
        UNION ALL SELECT *, 'distance', 0, trip_distance, pulocationid, dolocationid FROM classed
        UNION ALL SELECT *, 'distance', 1, trip_distance, 0, pulocationid FROM classed
        UNION ALL SELECT *, 'distance', 2, trip_distance, 0, 0 FROM classed
    )
),
norms AS (
    SELECT measure, reach, one, other, quantile_cont(level, [0.25, 0.5, 0.75]) AS quartiles
    FROM measured WHERE one + other IS NOT NULL GROUP BY ALL HAVING count(level) >= 8
),
scored AS (
    SELECT trip.*,
        (level - quartiles[2]) / greatest((quartiles[3] - quartiles[1]) / 1.349, 10) AS score
    FROM measured trip
    LEFT JOIN norms ON trip.measure = norms.measure AND trip.reach = norms.reach
        AND trip.other = norms.other
        AND if(trip.measure = 'distance', trip.one, 0 * trip.one)
            = if(norms.measure = 'distance', norms.one, 0)
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, pickup_time, dropoff_time, trip.measure
        ORDER BY norms.reach NULLS LAST, abs(trip.one - norms.one), norms.one) = 1
)
SELECT vendorid, pickup_time, dropoff_time, pulocationid, dolocationid,
    max(score) FILTER (measure = 'fare') AS fare_score,
    max(score) FILTER (measure = 'duration') AS duration_score,
    max(score) FILTER (measure = 'distance') AS distance_score,
    max(abs(score)) AS anomaly_score,
    first(measure || if(score > 0, '_too_high', '_too_low') ORDER BY abs(score) DESC, measure DESC)
        FILTER (abs(score) >= 5) AS finding
FROM scored GROUP BY ALL
