-- Per sensor and UTC day: minutes with readings, readings, first and last ts.
SELECT serial_number, CAST(ts AS DATE) AS reading_date,
       count(DISTINCT date_trunc('minute', ts)) AS active_minutes, count(*) AS readings,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({{accepted_readings}}) GROUP BY 1, 2
