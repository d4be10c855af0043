-- Each sensor's alarm reading whose message arrived last.
SELECT edge_id, serial_number, strftime(ts_ms, '%Y%m%d%H%M') AS time_bucket, ts_ms AS ts, depth, value
FROM (SELECT *, date_trunc('millisecond', ts) AS ts_ms FROM ({{accepted_readings}}) WHERE value > 101)
QUALIFY row_number() OVER (PARTITION BY serial_number
                           ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
