SELECT CAST(floor(trip_duration / 5) * 5 AS BIGINT) AS bin_start, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER () AS share
FROM trips GROUP BY 1
