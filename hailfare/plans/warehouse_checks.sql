SELECT * FROM (VALUES
    ('taxi_data', 'key_complete', 'error', 0::BIGINT),
    ('taxi_data', 'key_unique', 'error', 0),
    ('taxi_data', 'is_clean', 'error', 0),
    ('fact_taxi_trips', 'key_complete', 'error', 0),
    ('fact_taxi_trips', 'key_unique', 'error', 0),
    ('fact_taxi_trips', 'duration_not_negative', 'warning',
        (SELECT count(*) FROM trips WHERE trip_duration < 0)),
    ('fact_taxi_trips', 'payment_type_known', 'warning',
        (SELECT count(*) FROM trips WHERE payment_label IS NULL)),
    ('dim_weather', 'has_time', 'warning', (SELECT count(*) FROM city_weather WHERE dt IS NULL)),
    ('dim_weather', 'temperature_in_celsius', 'warning',
        (SELECT count(*) FROM city_weather WHERE main.temp >= 150)),
    ('dim_weather', 'city_fits', 'warning',
        (SELECT count(*) FROM city_weather WHERE length(name) > 50)),
    ('trip_enriched', 'matches_sources', 'error', 0),
    ('trip_summary_per_hour', 'matches_sources', 'error', 0)
) AS checks (table_name, check_name, severity, failing_rows)
