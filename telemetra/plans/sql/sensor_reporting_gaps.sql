-- Pauses longer than 30 minutes between a sensor's consecutive accepted readings.
SELECT serial_number, prev_ts AS gap_start, ts AS gap_end,
       (epoch_us(ts) - epoch_us(prev_ts)) / 60000000.0 AS gap_minutes
FROM (SELECT serial_number, ts, lag(ts) OVER (PARTITION BY serial_number ORDER BY ts) AS prev_ts
      FROM ({{accepted_readings}}))
WHERE (epoch_us(ts) - epoch_us(prev_ts)) / 60000000.0 > 30
