-- Accepted readings: an event time and a non-empty serial number.
SELECT * FROM ({{parsed_messages}})
WHERE ts IS NOT NULL AND serial_number IS NOT NULL AND serial_number <> ''
