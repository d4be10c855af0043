-- What the tables hold of each sensor when every message counts once.
WITH r AS (SELECT serial_number, count(*) AS archived FROM ({{accepted_readings}}) GROUP BY 1),
d AS (SELECT serial_number, count(*) AS detail_rows FROM ({{detail_rows}}) GROUP BY 1)
SELECT serial_number, archived, archived AS summarized, detail_rows, l.ts AS last_ts, a.ts AS alarm_ts
FROM r JOIN d USING (serial_number) JOIN ({{stream_last_reading}}) l USING (serial_number)
LEFT JOIN ({{stream_alarm}}) a USING (serial_number)
