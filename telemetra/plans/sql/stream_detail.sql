-- Reading history: one row per sensor and millisecond, the last arrival wins.
SELECT edge_id, serial_number, time_bucket, ts, depth, value FROM ({{detail_rows}})
