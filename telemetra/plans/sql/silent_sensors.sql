-- Described, non-retired sensors without a reading in the day before 2026-05-14 00:00.
WITH r AS ({{accepted_readings}})
SELECT m.serial_number, (SELECT max(ts) FROM r WHERE r.serial_number = m.serial_number) AS last_ts
FROM ({{sensor_meta}}) m
WHERE m.retired IS NOT TRUE
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.serial_number = m.serial_number
                  AND r.ts >= TIMESTAMP '2026-05-13 00:00:00' AND r.ts < TIMESTAMP '2026-05-14 00:00:00')
