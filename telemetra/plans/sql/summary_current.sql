-- Current rows of the stored summary: the newest write per key.
SELECT serial_number, time_bucket, max_depth, max_value, min_depth, min_value, sum_depth, sum_value,
       avg_depth, avg_value, mean_depth, mean_value, stddev_depth, stddev_value, row_count
FROM summary_writes
QUALIFY row_number() OVER (PARTITION BY serial_number, time_bucket
                           ORDER BY written_at DESC, batch_id DESC) = 1
