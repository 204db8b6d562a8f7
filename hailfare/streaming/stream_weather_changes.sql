WITH ordered AS (
    SELECT *, lag(weather_class) OVER in_order AS previous_class, row_number() OVER in_order AS n,
        count(*) OVER (PARTITION BY city) AS total
    FROM revised_readings WINDOW in_order AS (PARTITION BY city ORDER BY dt)
)
SELECT city, observed_at AS valid_from, lead(observed_at) OVER changes AS valid_to, weather_class,
    previous_class, coalesce(lead(n) OVER changes, total + 1) - n AS reading_count
FROM ordered WHERE weather_class IS DISTINCT FROM previous_class
WINDOW changes AS (PARTITION BY city ORDER BY dt)
