-- Current rows of the stored latest-alarm table.
SELECT edge_id, serial_number, time_bucket, timezone('UTC', ts) AS ts, depth, value
FROM alarm_writes
QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY written_at DESC, batch_id DESC) = 1
