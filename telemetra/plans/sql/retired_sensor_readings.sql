-- Retired sensors that still send readings.
SELECT r.serial_number, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       any_value(m.main_date) AS main_date
FROM ({{accepted_readings}}) r JOIN ({{sensor_meta}}) m USING (serial_number)
WHERE m.retired
GROUP BY 1
