SELECT vendorid, pickup_time, dropoff_time, temperature, wind_speed, weather_class, wind_band,
    weather_hour AS matched_weather_hour
FROM trips LEFT JOIN hour_readings ON hour_start = weather_hour
