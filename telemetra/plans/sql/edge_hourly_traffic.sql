-- Per gateway and UTC hour: readings, distinct sensors, alarm readings.
SELECT edge_id, date_trunc('hour', ts) AS hour, count(*) AS readings,
       count(DISTINCT serial_number) AS sensors, count(*) FILTER (WHERE value > 101) AS alarms
FROM ({{accepted_readings}}) GROUP BY 1, 2
