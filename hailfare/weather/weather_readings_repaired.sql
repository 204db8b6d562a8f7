WITH files AS (SELECT DISTINCT *, nullif(trim(city, ' '), '') AS spelling FROM feed_readings),
counted AS (SELECT *, count(*) OVER (PARTITION BY spelling) AS uses FROM files),
mended AS (
    SELECT *,
        first(spelling) OVER (PARTITION BY lower(spelling) ORDER BY uses DESC, spelling) AS name,
        CASE WHEN dt <> 0 THEN observed_at END AS moment,
        nullif(trim(weather_condition, ' '), '') AS word,
        upper(left(word, 1)) || lower(substr(word, 2)) AS condition
    FROM counted
)
SELECT file_name, name AS city, moment AS "timestamp", celsius AS temperature,
    condition AS weather_condition,
    concat_ws(',',
        CASE WHEN name IS DISTINCT FROM mended.city THEN 'city' END,
        CASE WHEN dt = 0 THEN 'timestamp' END,
        CASE WHEN celsius <> mended.temperature THEN 'temperature' END,
        CASE WHEN condition IS DISTINCT FROM mended.weather_condition THEN 'weather_condition' END
    ) AS repairs
FROM mended
