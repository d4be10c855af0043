-- sensor_meta from the CSV lines: accepted lines, the greatest line_no per serial number.
SELECT serial_number, deploy_date, floor, hive_num, latitude, longitude, main_date, manuf_date,
       retired, sensor_type, vendor, wing, lat_long
FROM ({{meta_lines_parsed}})
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY line_no DESC) = 1
