SELECT CASE WHEN trip_duration < 10 THEN '<10' WHEN trip_duration <= 40 THEN '10-40' ELSE '>40' END
        AS duration_band,
    count(*) AS trip_count, count(tip_percent) AS tip_count, avg(tip_percent) AS avg_tip_percent
FROM trips GROUP BY 1
