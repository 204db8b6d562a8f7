SELECT pulocationid, pickup_hour,
    count(*) FILTER (day = 1) AS sunday, count(*) FILTER (day = 2) AS monday,
    count(*) FILTER (day = 3) AS tuesday, count(*) FILTER (day = 4) AS wednesday,
    count(*) FILTER (day = 5) AS thursday, count(*) FILTER (day = 6) AS friday,
    count(*) FILTER (day = 7) AS saturday
FROM (
    SELECT pulocationid, pickup_hour, pickup_day_of_week AS day FROM trips
    UNION ALL
    SELECT pulocationid, CAST(unnest(range(24)) AS INTEGER), NULL
    FROM (SELECT DISTINCT pulocationid FROM trips)
) GROUP BY 1, 2
