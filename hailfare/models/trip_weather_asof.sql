-- A repeated or skipped time keeps the offset that was in force two hours earlier on the clock.
WITH converted AS (
    SELECT *,
        timezone('America/New_York', pickup_time) AS as_given,
        timezone('America/New_York', pickup_time - INTERVAL 2 HOUR) + INTERVAL 2 HOUR AS as_before,
        CAST(epoch(CASE WHEN timezone('America/New_York', as_before) = pickup_time
            THEN as_before ELSE as_given END) AS BIGINT) AS instant
    FROM trips
)
SELECT vendorid, pickup_time, dropoff_time, instant - dt AS age_seconds, temperature,
    weather_condition
FROM converted LEFT JOIN city_readings ON dt BETWEEN instant - 10800 AND instant
QUALIFY row_number() OVER (
    PARTITION BY vendorid, pickup_time, dropoff_time ORDER BY dt DESC, file_name DESC) = 1
