-- Alarm readings without an earlier-arrived alarm of their sensor within 5 minutes, with metadata.
WITH a AS (SELECT *, date_trunc('millisecond', ts) AS ms, ("timestamp", partition, "offset") AS came
           FROM ({{accepted_readings}}) WHERE value > 101)
SELECT n.serial_number, n.ms AS ts, n.edge_id, n.depth, n.value, m.deploy_date, m.floor, m.hive_num, m.latitude,
       m.longitude, m.main_date, m.manuf_date, m.retired, m.sensor_type, m.vendor, m.wing, m.lat_long
FROM a n LEFT JOIN ({{sensor_meta}}) m USING (serial_number)
WHERE NOT EXISTS (SELECT 1 FROM a o WHERE o.serial_number = n.serial_number AND o.came < n.came
                  AND o.ms > n.ms - INTERVAL 5 MINUTE AND o.ms < n.ms + INTERVAL 5 MINUTE)
