-- Stored summaries whose label shares its first 11 characters with the newest label.
WITH cur AS ({{summary_current}})
SELECT * FROM cur
WHERE substr(time_bucket, 1, 11) = (SELECT substr(max(time_bucket), 1, 11) FROM cur)
