-- The 20 sensor_meta rows with the smallest serial numbers.
SELECT * FROM ({{sensor_meta}}) ORDER BY serial_number LIMIT 20
