-- Daily levels per City, parameter and unit over deduplicated measurements.
WITH d AS (
  SELECT * FROM readings_history WHERE datetime_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id, datetime_utc
    ORDER BY run_id DESC, value DESC NULLS LAST, sensor_name DESC NULLS LAST, City DESC NULLS LAST,
             datetime_local DESC NULLS LAST, location_name DESC NULLS LAST) = 1
), m AS (
  SELECT *,
    CASE WHEN strpos(sensor_name, ' ') > 0 THEN substr(sensor_name, 1, strpos(sensor_name, ' ') - 1) ELSE sensor_name END AS parameter,
    CASE WHEN strpos(sensor_name, ' ') > 0 THEN substr(sensor_name, strpos(sensor_name, ' ') + 1) END AS unit,
    CASE WHEN regexp_matches(datetime_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$')
         THEN try_strptime(datetime_utc, '%Y-%m-%dT%H:%M:%SZ') END AS observed_at
  FROM d
)
SELECT City, parameter, unit, CAST(observed_at AS DATE) AS day, count(value) AS n,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN sensor_id END) AS n_sensors,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM m WHERE observed_at IS NOT NULL GROUP BY ALL
