-- Fresh minute summaries replace stored rows of the same key; other stored rows stay.
WITH fresh AS ({{minute_summary}}), stored AS ({{summary_current}})
SELECT * FROM fresh
UNION ALL
SELECT s.* FROM stored s ANTI JOIN fresh f USING (serial_number, time_bucket)
