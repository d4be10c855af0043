-- Final reading count of every sensor minute.
SELECT serial_number, time_bucket, row_count FROM ({{minute_summary}})
