-- Runs of consecutive over-limit measurements per sensor and limit.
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
, s AS (
  SELECT m.location_id, m.sensor_id, l.parameter, l.unit, l.threshold, m.observed_at, m.value,
         coalesce(m.value > l.threshold, false) AS over
  FROM m JOIN (SELECT DISTINCT parameter, unit, threshold FROM alert_limits WHERE threshold IS NOT NULL) l ON m.parameter = l.parameter AND m.unit = l.unit
  WHERE m.observed_at IS NOT NULL
), e AS (
  SELECT *, sum(CASE WHEN over THEN 0 ELSE 1 END) OVER (PARTITION BY location_id, sensor_id, parameter, unit, threshold
            ORDER BY observed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM s
)
SELECT location_id, sensor_id, parameter, unit, threshold, min(observed_at) AS start_at, max(observed_at) AS end_at,
       count(*) AS n_readings, max(value) AS max_value
FROM e WHERE over GROUP BY location_id, sensor_id, parameter, unit, threshold, ep
