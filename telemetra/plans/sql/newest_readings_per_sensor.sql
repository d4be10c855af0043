-- Each sensor's five newest history rows, newest first.
SELECT * FROM (
  SELECT edge_id, serial_number, time_bucket, ts, depth, value,
         row_number() OVER (PARTITION BY serial_number ORDER BY ts DESC)::INTEGER AS position
  FROM ({{detail_rows}}))
WHERE position <= 5
