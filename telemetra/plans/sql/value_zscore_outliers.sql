-- Readings more than three deviations from their sensor's mean that day.
WITH v AS (SELECT * FROM ({{accepted_readings}})
           WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
g AS (SELECT serial_number, CAST(ts AS DATE) AS d, avg(value) AS m, stddev_samp(value) AS s
      FROM v GROUP BY 1, 2 HAVING count(*) >= 3 AND stddev_samp(value) > 0)
SELECT v.partition, v."offset", v.serial_number, v.ts, v.value, (v.value - g.m) / g.s AS z
FROM v JOIN g ON v.serial_number = g.serial_number AND CAST(v.ts AS DATE) = g.d
WHERE abs(v.value - g.m) > 3 * g.s
