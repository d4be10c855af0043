-- Reading history: one row per sensor and millisecond, the last arrival wins.
SELECT edge_id, serial_number, strftime(ts_ms, '%Y%m%d%H%M') AS time_bucket, ts_ms AS ts,
       depth, value, "timestamp" AS written_at
FROM (SELECT *, date_trunc('millisecond', ts) AS ts_ms FROM ({{accepted_readings}}))
QUALIFY row_number() OVER (PARTITION BY serial_number, ts_ms
                           ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
