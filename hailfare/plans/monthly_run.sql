SELECT 'processed_trips' AS output_name, count(*) AS row_count FROM records WHERE is_clean
UNION ALL SELECT 'taxi_data', count(*) FROM cleaned_trips
UNION ALL SELECT 'fact_taxi_trips', count(*) FROM trips
UNION ALL SELECT 'weather_data', count(*) FROM city_weather
UNION ALL SELECT 'dim_weather', count(*) FROM city_weather
UNION ALL SELECT 'trip_enriched', count(*) FROM pairs
UNION ALL SELECT 'trip_summary_per_hour', count(*) FROM hourly_summary
UNION ALL SELECT 'high_value_customers', count(*) FROM generous_payers
