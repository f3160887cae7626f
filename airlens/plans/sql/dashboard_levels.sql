-- Levels of every sensor by hour, day, week and month.
WITH d AS (
  SELECT * FROM readings_history
  QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id, datetime_utc
    ORDER BY run_id DESC NULLS LAST, value DESC NULLS LAST, City NULLS LAST, sensor_name NULLS LAST) = 1
), m AS (
  SELECT *,
    CASE WHEN strpos(sensor_name, ' ') > 0 THEN substr(sensor_name, 1, strpos(sensor_name, ' ') - 1) ELSE sensor_name END AS parameter,
    CASE WHEN strpos(sensor_name, ' ') > 0 THEN substr(sensor_name, strpos(sensor_name, ' ') + 1) END AS unit,
    try_strptime(datetime_utc, '%Y-%m-%dT%H:%M:%SZ') AS observed_at
  FROM d
), g AS (
  SELECT unnest(['hour', 'day', 'week', 'month']) AS grain, * FROM m WHERE observed_at IS NOT NULL
)
SELECT grain, CAST(date_trunc(grain, observed_at) AS TIMESTAMP) AS bucket_start, City, location_id, sensor_id,
       parameter, unit, count(value) AS n, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM g GROUP BY ALL
