-- Same result as the per-minute summary over all messages.
SELECT * FROM ({{minute_summary}})
