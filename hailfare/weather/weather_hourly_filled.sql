WITH spans AS (
    SELECT *, lead(dt) OVER in_order - dt AS span,
        lead(temperature) OVER in_order AS next_temperature
    FROM revised_readings WHERE temperature IS NOT NULL
    WINDOW in_order AS (PARTITION BY city ORDER BY dt)
),
later_hours AS (
    SELECT *, weather_hour + to_hours(unnest(range(1, 8))) AS hour_start
    FROM spans WHERE span <= 21600
)
SELECT city, weather_hour AS hour_start, temperature, CAST(0 AS BIGINT) AS span_seconds
FROM spans WHERE observed_at = weather_hour
UNION ALL
SELECT city, hour_start,
    temperature + (next_temperature - temperature) * (epoch(hour_start) - dt) / span, span
FROM later_hours WHERE epoch(hour_start) < dt + span
