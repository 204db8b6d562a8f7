SELECT file_name, observed_at AS "timestamp", temperature, humidity, pressure, city
FROM file_readings
