-- Every message parsed: fields split on ';', event time and measures validated.
SELECT partition, "offset", "timestamp", text, edge_id, serial_number, ts, depth, value,
       strftime(ts, '%Y%m%d%H%M') AS time_bucket
FROM (
  SELECT partition, "offset", "timestamp", text, parts[1] AS edge_id, parts[2] AS serial_number,
         CASE WHEN regexp_full_match(f4, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(f4 AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(f5, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]')
              THEN TRY_CAST(f5 AS DOUBLE) END AS depth,
         CASE WHEN regexp_full_match(f6, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]')
              THEN TRY_CAST(f6 AS DOUBLE) END AS value
  FROM (
    SELECT partition, "offset", timezone('UTC', "timestamp") AS "timestamp", text, parts,
           trim(parts[4], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f4,
           trim(parts[5], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f5,
           trim(parts[6], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f6
    FROM (SELECT partition, "offset", "timestamp", decode(value) AS text,
                 string_split(decode(value), ';') AS parts
          FROM sensor_messages)
  )
)
