-- Row count of each ingest output.
WITH p AS ({{parsed_messages}}),
a AS (SELECT * FROM p WHERE ts IS NOT NULL AND serial_number IS NOT NULL AND serial_number <> ''),
s AS (SELECT serial_number, date_trunc('minute', ts) FROM a GROUP BY ALL)
SELECT 'archive' AS output, count(*)::BIGINT AS rows FROM p
UNION ALL SELECT 'detail', count(*) FROM (SELECT DISTINCT serial_number, date_trunc('millisecond', ts) FROM a)
UNION ALL SELECT 'last', count(DISTINCT serial_number) FROM a
UNION ALL SELECT 'alarm', count(DISTINCT serial_number) FROM a WHERE value > 101
UNION ALL SELECT 'summary', count(*) FROM s
UNION ALL SELECT 'rejects', count(*) FROM p WHERE NOT (ts IS NOT NULL AND serial_number IS NOT NULL AND serial_number <> '')
