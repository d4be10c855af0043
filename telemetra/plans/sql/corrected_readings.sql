-- Sensor-milliseconds sent with two or more distinct measure pairs, and the last-arriving pair.
WITH r AS (SELECT serial_number, date_trunc('millisecond', ts) AS ts, depth, value,
                  "timestamp", partition, "offset" FROM ({{accepted_readings}})),
v AS (SELECT serial_number, ts, count(DISTINCT (depth, value)) AS versions FROM r GROUP BY 1, 2),
k AS (SELECT serial_number, ts, depth AS kept_depth, value AS kept_value FROM r
      QUALIFY row_number() OVER (PARTITION BY serial_number, ts
                                 ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1)
SELECT v.serial_number, v.ts, v.versions, k.kept_depth, k.kept_value
FROM v JOIN k USING (serial_number, ts)
WHERE v.versions >= 2
