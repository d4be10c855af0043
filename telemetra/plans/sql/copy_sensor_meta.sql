-- The sensor_meta table loaded from the CSV lines.
SELECT * FROM ({{sensor_meta}})
