-- Message texts sent two or more times.
SELECT decode(value) AS text, count(*) AS copies, min(timezone('UTC', "timestamp")) AS first_arrival,
       max(timezone('UTC', "timestamp")) AS last_arrival
FROM sensor_messages GROUP BY 1 HAVING count(*) >= 2
