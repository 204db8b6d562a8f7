SELECT 'source_fact_taxi_trips' AS model_name, 'view' AS materialization, count(*) AS row_count
FROM trips
UNION ALL SELECT 'source_dim_weather', 'view', count(*) FROM city_weather
UNION ALL SELECT 'trip_enriched', 'table', count(*) FROM pairs
UNION ALL SELECT 'trip_summary_per_hour', 'table', count(*) FROM hourly_summary
UNION ALL SELECT 'high_value_customers', 'table', count(*) FROM generous_payers
