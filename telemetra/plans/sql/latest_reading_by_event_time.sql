-- Each sensor's newest reading by event time; ties go to the later arrival.
SELECT edge_id, serial_number, strftime(ts_ms, '%Y%m%d%H%M') AS time_bucket, ts_ms AS ts, depth, value
FROM (SELECT *, date_trunc('millisecond', ts) AS ts_ms FROM ({{accepted_readings}}))
QUALIFY row_number() OVER (PARTITION BY serial_number
                           ORDER BY ts_ms DESC, "timestamp" DESC, partition DESC, "offset" DESC) = 1
