SELECT city, weather_hour + INTERVAL 1 HOUR AS gap_start,
    lead(weather_hour) OVER (PARTITION BY city ORDER BY dt) AS gap_end,
    date_diff('hour', gap_start, gap_end) AS missing_hours
FROM revised_readings QUALIFY missing_hours > 0
