-- Per UTC hour: distinct sensors, readings, distinct alarming sensors.
SELECT date_trunc('hour', ts) AS hour, count(DISTINCT serial_number) AS sensors, count(*) AS readings,
       count(DISTINCT CASE WHEN value > 101 THEN serial_number END) AS alarm_sensors
FROM ({{accepted_readings}}) GROUP BY 1
