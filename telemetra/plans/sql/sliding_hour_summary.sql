-- Per sensor and 60-minute window starting every 10 minutes: count, mean and max value.
SELECT serial_number, window_start, count(*) AS readings, avg(value) AS avg_value, max(value) AS max_value
FROM (SELECT serial_number, value,
             time_bucket(INTERVAL 10 MINUTE, ts) - INTERVAL 10 MINUTE * k AS window_start
      FROM ({{accepted_readings}}), range(6) AS steps(k))
GROUP BY 1, 2
