-- Terms shared by the plain SQL statements of the queries.
WITH records AS (
    SELECT *,
        tpep_pickup_datetime AS pickup_time,
        tpep_dropoff_datetime AS dropoff_time,
        CAST(pickup_time AS DATE) AS pickup_date,
        date_trunc('hour', pickup_time) AS hour_start,
        CAST(hour(pickup_time) AS INTEGER) AS pickup_hour,
        CAST(dayofweek(pickup_time) + 1 AS INTEGER) AS pickup_day_of_week,
        date_diff('second', pickup_time, dropoff_time) AS duration_seconds,
        duration_seconds / 60 AS trip_duration,
        CASE WHEN trip_distance <= 2 THEN '0-2 km' WHEN trip_distance <= 5 THEN '2-5 km'
            ELSE '>5 km' END AS distance_bin,
        CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
            END AS payment_label,
        -- By way of text, so that the shortest decimal form is rounded and not the binary value.
        round((tip_amount / nullif(fare_amount, 0) * 100)::VARCHAR::DECIMAL(38, 22), 2)
            ::VARCHAR::DOUBLE AS tip_percent,
        vendorid IS NOT NULL AND pickup_time IS NOT NULL AND dropoff_time IS NOT NULL AS has_key,
        coalesce(passenger_count > 0 AND trip_distance > 0, false) AS is_clean
    FROM raw_trips
),
trips AS (
    SELECT * FROM records WHERE has_key
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, pickup_time, dropoff_time ORDER BY source_file, file_row) = 1
),
cleaned_trips AS (
    SELECT * FROM records WHERE has_key AND is_clean
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, pickup_time, dropoff_time ORDER BY source_file, file_row) = 1
),
parsed_files AS (
    SELECT *,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc,
        NOT regexp_matches(body, '\S') AS is_blank
    FROM weather_files
),
flat_documents AS (
    SELECT 'city' AS origin, file_name, fetched_at, dt, name AS city,
        main.temp AS temperature, main.humidity AS humidity, main.pressure AS pressure,
        wind.speed AS wind_speed, weather[1].main AS weather_condition
    FROM city_weather
    UNION ALL
    SELECT 'feed', file_name, fetched_at, dt, name,
        main.temp, main.humidity, main.pressure, wind.speed, weather[1].main
    FROM weather_feed
    UNION ALL
    -- A value's JSON text converts to a number only if it is one: text keeps its quotes.
    SELECT 'file', file_name, fetched_at,
        CASE WHEN json_type(doc, '$.dt') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.dt' AS BIGINT) END,
        CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END,
        TRY_CAST(json_extract(doc, '$.main.temp')::VARCHAR AS DOUBLE),
        TRY_CAST(json_extract(doc, '$.main.humidity')::VARCHAR AS DOUBLE),
        TRY_CAST(json_extract(doc, '$.main.pressure')::VARCHAR AS DOUBLE),
        TRY_CAST(json_extract(doc, '$.wind.speed')::VARCHAR AS DOUBLE),
        CASE WHEN json_type(doc, '$.weather[0].main') = 'VARCHAR'
            THEN doc ->> '$.weather[0].main' END
    FROM parsed_files WHERE NOT is_blank
),
readings AS NOT MATERIALIZED (
    SELECT *,
        make_timestamp(dt * 1000000) AS observed_at,
        date_trunc('hour', observed_at) AS weather_hour,
        CASE WHEN weather_condition = 'Clear' THEN 'Clear'
            WHEN weather_condition IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 'Rainy'
            WHEN weather_condition = 'Snow' THEN 'Snowy' ELSE 'Other' END AS weather_class,
        CASE weather_class WHEN 'Clear' THEN 'Clair' WHEN 'Rainy' THEN 'Pluvieux/Orageux'
            ELSE 'Autre' END AS weather_category,
        CASE WHEN wind_speed < 5 THEN '<5' WHEN wind_speed <= 10 THEN '5-10'
            WHEN wind_speed > 10 THEN '>10' END AS wind_band,
        CASE WHEN temperature >= 150 THEN temperature - 273.15 ELSE temperature END AS celsius,
        fetched_at > observed_at + INTERVAL 7200 SECOND AS is_late
    FROM flat_documents
),
city_readings AS (SELECT * FROM readings WHERE origin = 'city'),
feed_readings AS (SELECT * FROM readings WHERE origin = 'feed'),
file_readings AS (SELECT * FROM readings WHERE origin = 'file'),
checked_files AS (
    SELECT file_name, parsed_files.fetched_at, body, observed_at, is_late,
        CASE
            WHEN is_blank THEN 'blank'
            WHEN doc IS NULL THEN 'unreadable'
            WHEN json_type(doc, '$.dt') <> 'NULL' AND dt IS NULL
                OR json_type(doc, '$.main.temp') <> 'NULL' AND temperature IS NULL
                OR json_type(doc, '$.main.humidity') <> 'NULL' AND humidity IS NULL
                OR json_type(doc, '$.main.pressure') <> 'NULL' AND pressure IS NULL
                OR json_type(doc, '$.wind.speed') <> 'NULL' AND wind_speed IS NULL
                OR json_type(doc, '$.main') NOT IN ('NULL', 'OBJECT')
                OR json_type(doc, '$.wind') NOT IN ('NULL', 'OBJECT')
                OR json_type(doc, '$.weather[0]') NOT IN ('NULL', 'OBJECT')
                OR json_type(doc, '$.name') NOT IN ('NULL', 'VARCHAR')
                OR json_type(doc, '$.weather[0].main') NOT IN ('NULL', 'VARCHAR')
                OR json_type(doc, '$.weather') NOT IN ('NULL', 'ARRAY') THEN 'wrong_type'
            WHEN dt IS NULL THEN 'no_time'
            WHEN length(city) > 50 OR length(weather_condition) > 50 THEN 'too_long'
        END AS reason
    FROM parsed_files LEFT JOIN file_readings USING (file_name)
),
hour_readings AS (
    SELECT * FROM city_readings WHERE dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY weather_hour ORDER BY dt DESC, file_name DESC) = 1
),
delivered_hours AS (
    SELECT unnest(range(date_trunc('month', min(file_month))::TIMESTAMP,
        last_day(max(file_month)) + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start
    FROM raw_trips
),
true_hours AS (
    SELECT hour_start, coalesce(found, 0) AS pickups, weather_hour, weather_class, celsius,
        is_delivered
    FROM (
        SELECT *, true AS is_delivered FROM delivered_hours
        WHERE timezone('America/New_York', timezone('America/New_York', hour_start)) = hour_start
    )
    FULL JOIN (SELECT hour_start, count(*) AS found FROM trips GROUP BY 1) USING (hour_start)
    -- One o'clock is counted from midnight, so that it is the first of two where it is repeated.
    JOIN hour_readings ON weather_hour = timezone('UTC', CASE hour(hour_start)
        WHEN 1 THEN timezone('America/New_York', hour_start - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
        ELSE timezone('America/New_York', hour_start) END)
),
revised_readings AS (
    SELECT * FROM feed_readings WHERE city IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, dt ORDER BY file_name DESC) = 1
),
pairs AS (SELECT * FROM trips LEFT JOIN city_readings ON hour_start = weather_hour),
hourly_summary AS (
    SELECT hour_start AS pickup_hour, weather_category, count(*) AS trip_count,
        avg(trip_duration) AS avg_trip_duration, avg(tip_percent) AS avg_tip_percent
    FROM pairs GROUP BY 1, 2
),
generous_payers AS (
    SELECT payment_label AS customer_type, count(tip_percent) AS trip_count,
        sum(tip_percent) AS total_tip_percent, avg(tip_percent) AS avg_tip_percent
    FROM pairs GROUP BY 1 HAVING count(tip_percent) > 10 AND avg(tip_percent) > 15
)
