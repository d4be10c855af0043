-- The 20 sensors with the most accepted readings and their share of all readings.
WITH c AS (SELECT serial_number, count(*) AS readings FROM ({{accepted_readings}}) GROUP BY 1)
SELECT row_number() OVER (ORDER BY readings DESC, serial_number)::INTEGER AS rank, serial_number, readings,
       readings / (SELECT sum(readings) FROM c)::DOUBLE AS share
FROM c ORDER BY readings DESC, serial_number LIMIT 20
