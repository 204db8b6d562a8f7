WITH onsets AS (
    SELECT wet.weather_hour AS onset
    FROM hour_readings wet
    JOIN hour_readings dry ON dry.weather_hour = wet.weather_hour - INTERVAL 1 HOUR
    WHERE wet.weather_class = 'Rainy' AND dry.weather_class <> 'Rainy'
),
compared AS (
    SELECT *, avg(pickups) FILTER (weather_class <> 'Rainy')
        OVER (PARTITION BY dayofweek(hour_start), hour(hour_start)) AS usual
    FROM true_hours WHERE is_delivered
)
SELECT CAST(date_diff('hour', onset, weather_hour) AS INTEGER) AS hours_since_onset,
    count(*) AS hour_count, CAST(sum(pickups) AS BIGINT) AS trip_count, sum(usual) AS usual_trips,
    trip_count / nullif(usual_trips, 0) AS lift
FROM compared
JOIN onsets ON weather_hour BETWEEN onset - INTERVAL 3 HOUR AND onset + INTERVAL 6 HOUR
WHERE usual IS NOT NULL GROUP BY 1
