-- Per UTC day, the ten sensors with the most alarm readings.
SELECT * FROM (
  SELECT alarm_date, row_number() OVER (PARTITION BY alarm_date ORDER BY alarms DESC, serial_number)::INTEGER AS rank,
         serial_number, alarms
  FROM (SELECT CAST(ts AS DATE) AS alarm_date, serial_number, count(*) AS alarms
        FROM ({{accepted_readings}}) WHERE value > 101 GROUP BY 1, 2))
WHERE rank <= 10
