WITH classes AS (
    SELECT weather_class, count(*) AS n, avg(tip_percent) AS mean, var_samp(tip_percent) AS variance
    FROM trips JOIN hour_readings ON hour_start = weather_hour
    WHERE tip_percent IS NOT NULL GROUP BY 1
)
SELECT own.weather_class, own.n AS trip_count, own.mean AS avg_tip_percent,
    sqrt(own.variance) AS stddev_tip_percent,
    (own.mean - clear.mean) / nullif(sqrt(own.variance / own.n + clear.variance / clear.n), 0)
        AS welch_t
FROM classes own
LEFT JOIN classes clear ON clear.weather_class = 'Clear' AND own.weather_class <> 'Clear'
