-- The newest alarm from the stream when a sensor has one, else the stored alarm.
WITH fresh AS ({{stream_alarm}}),
stored AS (
  SELECT edge_id, serial_number, time_bucket, timezone('UTC', ts) AS ts, depth, value
  FROM alarm_writes
  QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY written_at DESC, batch_id DESC) = 1)
SELECT * FROM fresh
UNION ALL
SELECT s.* FROM stored s ANTI JOIN fresh f USING (serial_number)
