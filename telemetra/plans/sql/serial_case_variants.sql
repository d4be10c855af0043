-- Serial numbers arriving in more than one ASCII letter case.
SELECT translate(serial_number, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS serial_folded,
       count(DISTINCT serial_number) AS spellings, count(*) AS readings,
       count(*) FILTER (WHERE serial_number <> translate(serial_number, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                          'abcdefghijklmnopqrstuvwxyz')) AS minority_readings
FROM ({{accepted_readings}}) GROUP BY 1 HAVING count(DISTINCT serial_number) >= 2
