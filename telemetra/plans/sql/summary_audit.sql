-- Stored and freshly computed minute summaries that disagree in the time both cover.
WITH s AS ({{summary_current}}), f AS ({{minute_summary}}),
j AS (SELECT coalesce(s.serial_number, f.serial_number) AS serial_number, coalesce(s.time_bucket, f.time_bucket) AS time_bucket,
             s.row_count AS stored_rows, f.row_count AS fresh_rows,
             CASE WHEN s.serial_number IS NULL THEN 'missing' WHEN f.serial_number IS NULL THEN 'unfounded'
                  WHEN s.row_count <> f.row_count
                    OR (s.max_depth, s.max_value, s.min_depth, s.min_value)
                       IS DISTINCT FROM (f.max_depth, f.max_value, f.min_depth, f.min_value)
                    OR (s.sum_depth IS DISTINCT FROM f.sum_depth AND coalesce(NOT abs(s.sum_depth - f.sum_depth)
                        <= 1e-6 * greatest(abs(s.sum_depth), abs(f.sum_depth)), true))
                    OR (s.sum_value IS DISTINCT FROM f.sum_value AND coalesce(NOT abs(s.sum_value - f.sum_value)
                        <= 1e-6 * greatest(abs(s.sum_value), abs(f.sum_value)), true))
                  THEN 'different' END AS finding
      FROM s FULL JOIN f ON s.serial_number = f.serial_number AND s.time_bucket = f.time_bucket)
SELECT serial_number, time_bucket, finding, stored_rows, fresh_rows FROM j
WHERE finding IS NOT NULL AND time_bucket BETWEEN (SELECT min(time_bucket) FROM f) AND (SELECT max(time_bucket) FROM s)
