-- Per day: readings, alarms and sensors by vendor and type, with vendor and day subtotals.
SELECT reading_date, vendor, sensor_type,
       CASE GROUPING_ID(reading_date, vendor, sensor_type) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END::INTEGER AS level,
       count(*) AS readings, count(*) FILTER (WHERE value > 101) AS alarms,
       count(DISTINCT serial_number) AS sensors
FROM (SELECT CAST(r.ts AS DATE) AS reading_date, m.vendor, m.sensor_type, r.value, r.serial_number
      FROM ({{accepted_readings}}) r JOIN ({{sensor_meta}}) m USING (serial_number))
GROUP BY ROLLUP (reading_date, vendor, sensor_type)
HAVING GROUPING_ID(reading_date, vendor, sensor_type) <= 3
