-- Sensors with a reading more than 5 s ahead of the broker.
SELECT serial_number, count(*) FILTER (WHERE ahead > 5) AS readings_ahead, max(ahead) AS max_ahead_s,
       count(*) AS readings
FROM (SELECT serial_number, (epoch_us(ts) - epoch_us("timestamp")) / 1000000.0 AS ahead
      FROM ({{accepted_readings}}))
GROUP BY 1 HAVING count(*) FILTER (WHERE ahead > 5) > 0
