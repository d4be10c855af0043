-- Every parsed message, once per copy.
SELECT partition, "offset", edge_id, serial_number, ts, depth, value, time_bucket
FROM ({{parsed_messages}})
