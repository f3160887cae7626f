-- Agreement of two sensors of one location and name over their shared times.
WITH d AS (
  SELECT * FROM readings_history
  QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id, datetime_utc
    ORDER BY run_id DESC NULLS LAST, value DESC NULLS LAST, sensor_name NULLS LAST) = 1
), m AS (
  SELECT * FROM d WHERE datetime_utc IS NOT NULL AND value IS NOT NULL AND sensor_name IS NOT NULL
)
SELECT a.location_id, a.sensor_name, a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, count(*) AS n,
       avg(a.value) AS avg_a, avg(b.value) AS avg_b, avg(abs(a.value - b.value)) AS mean_abs_diff,
       CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1 THEN corr(a.value, b.value) END AS correlation
FROM m a JOIN m b ON a.location_id = b.location_id AND a.sensor_name = b.sensor_name
                 AND a.datetime_utc = b.datetime_utc AND a.sensor_id < b.sensor_id
GROUP BY ALL
