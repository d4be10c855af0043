-- Each metadata line split on commas outside double quotes, typed, and accepted or rejected.
SELECT line_no, line, serial_number, deploy_date, floor, hive_num, latitude, longitude, main_date,
       manuf_date, retired, sensor_type, vendor, wing, lat_long,
       skip,
       NOT skip AND n_fields = 13 AND serial_number IS NOT NULL
         AND (r2 IS NULL OR deploy_date IS NOT NULL) AND (r3 IS NULL OR floor IS NOT NULL)
         AND (r4 IS NULL OR hive_num IS NOT NULL) AND (r7 IS NULL OR main_date IS NOT NULL)
         AND (r8 IS NULL OR manuf_date IS NOT NULL) AND (r9 IS NULL OR retired IS NOT NULL)
         AS accepted
FROM (
  SELECT line_no, line, n_fields, skip, r2, r3, r4, r7, r8, r9,
         r1 AS serial_number,
         CASE WHEN regexp_full_match(r2, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{4}')
              THEN timezone('UTC', try_strptime(r2, '%Y-%m-%d %H:%M:%S%z')) END AS deploy_date,
         CASE WHEN regexp_full_match(r3, '[+-]?\d+') THEN TRY_CAST(r3 AS INTEGER) END AS floor,
         CASE WHEN regexp_full_match(r4, '[+-]?\d+') THEN TRY_CAST(r4 AS INTEGER) END AS hive_num,
         r5 AS latitude, r6 AS longitude,
         CASE WHEN regexp_full_match(r7, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{4}')
              THEN timezone('UTC', try_strptime(r7, '%Y-%m-%d %H:%M:%S%z')) END AS main_date,
         CASE WHEN regexp_full_match(r8, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{4}')
              THEN timezone('UTC', try_strptime(r8, '%Y-%m-%d %H:%M:%S%z')) END AS manuf_date,
         CASE lower(r9) WHEN 'true' THEN true WHEN 'false' THEN false END AS retired,
         r10 AS sensor_type, r11 AS vendor, r12 AS wing, r13 AS lat_long
  FROM (
    SELECT line_no, line, len(f) AS n_fields,
           line = 'serial_number,deploy_date,floor,hive_num,latitude,longitude,main_date,manuf_date,retired,sensor_type,vendor,wing,lat_long'
             OR regexp_full_match(line, '\s*') AS skip,
           NULLIF(replace(f[1], chr(1), ','), '') AS r1, NULLIF(replace(f[2], chr(1), ','), '') AS r2,
           NULLIF(replace(f[3], chr(1), ','), '') AS r3, NULLIF(replace(f[4], chr(1), ','), '') AS r4,
           NULLIF(replace(f[5], chr(1), ','), '') AS r5, NULLIF(replace(f[6], chr(1), ','), '') AS r6,
           NULLIF(replace(f[7], chr(1), ','), '') AS r7, NULLIF(replace(f[8], chr(1), ','), '') AS r8,
           NULLIF(replace(f[9], chr(1), ','), '') AS r9, NULLIF(replace(f[10], chr(1), ','), '') AS r10,
           NULLIF(replace(f[11], chr(1), ','), '') AS r11, NULLIF(replace(f[12], chr(1), ','), '') AS r12,
           NULLIF(replace(f[13], chr(1), ','), '') AS r13
    FROM (
      SELECT line_no, line,
             string_split(array_to_string(list_transform(string_split(line, '"'),
                 lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', chr(1)) ELSE x END), ''), ',') AS f
      FROM meta_lines
    )
  )
)
