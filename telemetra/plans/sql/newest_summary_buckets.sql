-- Each sensor's three newest stored minute summaries.
SELECT * FROM (
  SELECT serial_number, time_bucket,
         row_number() OVER (PARTITION BY serial_number ORDER BY time_bucket DESC)::INTEGER AS position,
         row_count, max_value, min_value, avg_value
  FROM ({{summary_current}}))
WHERE position <= 3
