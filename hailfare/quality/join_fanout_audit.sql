WITH hours AS (
    SELECT hour_start, count(*) FILTER (category IS NULL) AS trip_count,
        count(category) AS reading_count, count(DISTINCT category) AS category_count
    FROM (
        SELECT hour_start, NULL AS category FROM trips
        UNION ALL SELECT weather_hour, weather_category FROM city_readings WHERE dt IS NOT NULL
    ) GROUP BY 1
)
SELECT *, trip_count * greatest(1, reading_count) AS enriched_rows,
    CASE WHEN trip_count = 0 THEN 'no_trips' WHEN reading_count = 0 THEN 'no_weather'
        WHEN reading_count > 1 THEN 'fan_out' ELSE 'ok' END AS status
FROM hours
