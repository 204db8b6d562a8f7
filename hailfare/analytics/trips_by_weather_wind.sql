SELECT weather_class, wind_band, count(*) AS trip_count FROM pairs GROUP BY 1, 2
