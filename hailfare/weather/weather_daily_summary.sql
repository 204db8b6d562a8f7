WITH dated AS (SELECT *, CAST(observed_at AS DATE) AS weather_date FROM revised_readings),
prevailing AS (
    SELECT city, weather_date, weather_condition AS prevailing_condition
    FROM dated WHERE weather_condition IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY city, weather_date ORDER BY count(*) DESC, weather_condition) = 1
),
reported AS (
    SELECT city, weather_date, count(DISTINCT element.main) AS conditions
    FROM dated
    JOIN (SELECT file_name, unnest(weather) AS element FROM weather_feed) USING (file_name)
    GROUP BY 1, 2
)
SELECT city, weather_date, count(*) AS reading_count, min(temperature) AS min_temperature,
    max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
    max(wind_speed) AS max_wind_speed, prevailing_condition,
    coalesce(conditions, 0) AS condition_count
FROM dated
LEFT JOIN prevailing USING (city, weather_date)
LEFT JOIN reported USING (city, weather_date)
GROUP BY city, weather_date, prevailing_condition, conditions
