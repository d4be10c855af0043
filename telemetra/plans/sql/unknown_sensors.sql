-- Serial numbers with readings and no metadata.
SELECT serial_number, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({{accepted_readings}}) r
WHERE NOT EXISTS (SELECT 1 FROM ({{sensor_meta}}) m WHERE m.serial_number = r.serial_number)
GROUP BY 1
