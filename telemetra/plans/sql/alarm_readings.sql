-- Accepted readings with value above 101 (NaN included).
SELECT partition, "offset", edge_id, serial_number, ts, depth, value, time_bucket
FROM ({{accepted_readings}})
WHERE value > 101
