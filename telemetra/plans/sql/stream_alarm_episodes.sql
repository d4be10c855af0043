-- Alarm episodes, and whether a normal reading or a gap of 5 minutes ended each.
WITH e AS ({{alarm_episodes}}), d AS ({{detail_rows}})
SELECT e.*, CASE WHEN (SELECT min(d.ts) FROM d WHERE d.serial_number = e.serial_number AND d.value IS NOT NULL
                         AND d.ts > e.end_ts) - e.end_ts < INTERVAL 5 MINUTE THEN 'normal'
                 WHEN (SELECT max(ts) FROM d) - e.end_ts >= INTERVAL 5 MINUTE THEN 'gap' END AS ended_by
FROM e
