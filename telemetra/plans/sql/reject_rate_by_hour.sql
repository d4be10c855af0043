-- Per UTC hour of arrival: messages, rejects, accepted readings with a NULL measure, reject share.
SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS messages,
       count(*) FILTER (WHERE NOT ok) AS rejects,
       count(*) FILTER (WHERE ok AND (depth IS NULL OR value IS NULL)) AS bad_measure,
       count(*) FILTER (WHERE NOT ok) / count(*)::DOUBLE AS reject_ratio
FROM (SELECT *, ts IS NOT NULL AND serial_number IS NOT NULL AND serial_number <> '' AS ok
      FROM ({{parsed_messages}}))
GROUP BY 1
