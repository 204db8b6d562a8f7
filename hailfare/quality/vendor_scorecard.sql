WITH judged AS (
    SELECT vendorid, file_month,
        duration_seconds IS NULL AS timeless,
        duration_seconds < 1 OR duration_seconds > 86400 AS impossible,
        (passenger_count > 0) IS NOT TRUE AS vacant,
        (trip_distance > 0) IS NOT TRUE AS motionless,
        abs(total_amount - coalesce(list_sum([fare_amount, extra, tip_amount, tolls_amount]), 0))
            > 0.005 AS miscounted,
        pulocationid IS NOT NULL AND origin.locationid IS NULL
            OR dolocationid IS NOT NULL AND destination.locationid IS NULL AS stray
    FROM records
    LEFT JOIN taxi_zones origin ON origin.locationid = pulocationid
    LEFT JOIN taxi_zones destination ON destination.locationid = dolocationid
)
SELECT vendorid, file_month, count(*) AS row_count,
    count(*) FILTER (timeless) AS no_times,
    count(*) FILTER (impossible) AS impossible_duration,
    count(*) FILTER (vacant) AS no_passengers,
    count(*) FILTER (motionless) AS no_distance,
    count(*) FILTER (miscounted) AS wrong_total,
    count(*) FILTER (stray) AS unknown_zone,
    1 - count(*) FILTER (timeless OR impossible OR vacant OR motionless OR miscounted OR stray)
        / count(*) AS sound_share
FROM judged GROUP BY 1, 2
