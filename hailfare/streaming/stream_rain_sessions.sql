WITH rainy AS (
    SELECT *, dt - lag(dt) OVER (PARTITION BY city ORDER BY dt) AS pause
    FROM feed_readings WHERE city IS NOT NULL AND dt IS NOT NULL AND weather_class = 'Rainy'
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 7200) OVER (PARTITION BY city ORDER BY dt) AS episode
    FROM rainy
)
SELECT city, min(observed_at) AS started_at, max(observed_at) AS ended_at,
    count(DISTINCT dt) AS moment_count, max(wind_speed) AS max_wind_speed
FROM numbered GROUP BY city, episode
