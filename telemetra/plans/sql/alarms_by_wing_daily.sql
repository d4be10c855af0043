-- Per wing and UTC day: alarm readings and distinct alarming sensors.
SELECT m.wing, CAST(r.ts AS DATE) AS alarm_date, count(*) AS alarms, count(DISTINCT r.serial_number) AS sensors
FROM ({{accepted_readings}}) r JOIN ({{sensor_meta}}) m USING (serial_number)
WHERE r.value > 101
GROUP BY 1, 2
