-- The enriched summary without averages and deviations.
SELECT serial_number, time_bucket, max_depth, max_value, min_depth, min_value, sum_depth, sum_value,
       row_count, deploy_date, floor, hive_num, latitude, longitude, main_date, manuf_date, retired,
       sensor_type, vendor, wing, lat_long
FROM ({{enrich_summary_job}})
