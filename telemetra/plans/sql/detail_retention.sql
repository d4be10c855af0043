-- History rows written after 2026-05-10 00:00 (7 days before 2026-05-17 00:00).
SELECT edge_id, serial_number, time_bucket, ts, depth, value, written_at
FROM ({{detail_rows}})
WHERE written_at > TIMESTAMP '2026-05-10 00:00:00'
