-- Per topic partition: offsets present and missing between the first and the last.
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS messages, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM sensor_messages GROUP BY topic, partition
