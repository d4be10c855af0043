-- Messages without an event time or a serial number, with the reason.
SELECT partition, "offset", "timestamp", text,
       CASE WHEN serial_number IS NULL OR serial_number = '' THEN 'no_serial' ELSE 'bad_ts' END AS reason
FROM ({{parsed_messages}})
WHERE NOT (ts IS NOT NULL AND serial_number IS NOT NULL AND serial_number <> '')
