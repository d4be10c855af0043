-- Per sensor and UTC day: statistics of depth and value and the reading count.
SELECT serial_number, strftime(date_trunc('day', ts), '%Y%m%d%H%M') AS time_bucket,
       max(depth) AS max_depth, max(value) AS max_value, min(depth) AS min_depth, min(value) AS min_value,
       sum(depth) AS sum_depth, sum(value) AS sum_value, avg(depth) AS avg_depth, avg(value) AS avg_value,
       avg(depth) AS mean_depth, avg(value) AS mean_value,
       stddev_samp(depth) AS stddev_depth, stddev_samp(value) AS stddev_value,
       count(*)::INTEGER AS row_count
FROM ({{accepted_readings}})
GROUP BY 1, 2
