-- Every message with key and value as UTF-8 text.
SELECT topic, partition, "offset", timezone('UTC', "timestamp") AS "timestamp",
       decode(key) AS key, decode(value) AS value
FROM sensor_messages
