-- Every message as a reading, malformed fields NULL.
SELECT partition, "offset", edge_id, serial_number, ts, depth, value, time_bucket
FROM ({{parsed_messages}})
