-- The newest ten minutes of stored summaries, joined to sensor metadata.
SELECT s.*, m.deploy_date, m.floor, m.hive_num, m.latitude, m.longitude, m.main_date, m.manuf_date,
       m.retired, m.sensor_type, m.vendor, m.wing, m.lat_long
FROM ({{ten_minute_slice}}) s JOIN ({{sensor_meta}}) m USING (serial_number)
