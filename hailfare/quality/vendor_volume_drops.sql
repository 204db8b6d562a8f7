WITH days AS (SELECT vendorid, pickup_date, count(*) AS trips FROM trips GROUP BY 1, 2),
expected AS (
    SELECT vendorid, judged.pickup_date, median(trips) AS usual_trips
    FROM (SELECT DISTINCT hour_start::DATE AS pickup_date FROM delivered_hours) judged
    JOIN days ON judged.pickup_date - days.pickup_date IN (7, 14, 21, 28)
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT vendorid, pickup_date, coalesce(trips, 0) AS trip_count, usual_trips
FROM expected LEFT JOIN days USING (vendorid, pickup_date)
WHERE usual_trips >= 10 AND trip_count / usual_trips < 0.7
