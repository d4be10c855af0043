-- Daily averages beside the mean of the other sensors with the same type and wing.
WITH d AS (SELECT serial_number, time_bucket, sensor_type, wing, avg_value FROM ({{sensor_daily_report}})
           WHERE avg_value IS NOT NULL AND isfinite(avg_value))
SELECT d.*, count(p.serial_number) AS peers, avg(p.avg_value) AS peer_avg_value
FROM d LEFT JOIN d p ON p.time_bucket = d.time_bucket AND p.sensor_type = d.sensor_type AND p.wing = d.wing
                    AND p.serial_number <> d.serial_number
GROUP BY ALL
