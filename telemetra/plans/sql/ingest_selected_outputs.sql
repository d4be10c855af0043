-- Each sensor's latest reading and latest alarm.
SELECT l.serial_number, l.edge_id, l.ts AS last_ts, l.depth AS last_depth, l.value AS last_value,
       a.ts AS alarm_ts, a.depth AS alarm_depth, a.value AS alarm_value
FROM ({{stream_last_reading}}) l LEFT JOIN ({{stream_alarm}}) a USING (serial_number)
