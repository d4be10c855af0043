-- Readings per minute over all sensors and their mean over the last five non-empty minutes.
SELECT 0::INTEGER AS pk, ts, "count",
       avg("count") OVER (ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS count_ma
FROM (SELECT date_trunc('minute', ts) AS ts, count(*) AS "count"
      FROM ({{accepted_readings}}) GROUP BY 1)
