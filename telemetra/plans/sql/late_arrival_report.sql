-- Per UTC day of arrival: readings, readings later than 60 s, greatest lateness.
SELECT CAST("timestamp" AS DATE) AS arrival_date, count(*) AS readings,
       count(*) FILTER (WHERE lat > 60) AS late, max(lat) AS max_lateness_s
FROM (SELECT "timestamp", (epoch_us("timestamp") - epoch_us(ts)) / 1000000.0 AS lat
      FROM ({{accepted_readings}}))
GROUP BY 1
