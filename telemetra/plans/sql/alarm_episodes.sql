-- Runs of consecutive alarm readings per sensor with steps under 5 minutes.
WITH d AS (SELECT serial_number, ts, value, value > 101 AS alarm FROM ({{detail_rows}}) WHERE value IS NOT NULL),
s AS (SELECT *, lag(ts) OVER w AS pts, lag(alarm) OVER w AS palarm FROM d
      WINDOW w AS (PARTITION BY serial_number ORDER BY ts)),
st AS (SELECT *, CASE WHEN alarm AND NOT coalesce(palarm AND ts - pts < INTERVAL 5 MINUTE, false)
                      THEN 1 ELSE 0 END AS is_start FROM s),
g AS (SELECT *, sum(is_start) OVER (PARTITION BY serial_number ORDER BY ts ROWS UNBOUNDED PRECEDING) AS grp FROM st)
SELECT serial_number, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(value) AS max_value
FROM g WHERE alarm GROUP BY serial_number, grp
