SELECT pickup_date, weather_class, wind_band, count(*) AS trip_count
FROM pairs WHERE weather_hour IS NOT NULL GROUP BY 1, 2, 3
