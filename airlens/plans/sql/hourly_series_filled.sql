-- Hourly series per sensor with gaps filled by linear interpolation.
WITH d AS (
  SELECT * FROM readings_history
  WHERE regexp_matches(datetime_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') AND regexp_matches(run_id, '^\d{14}$')
    AND try_strptime(run_id, '%Y%m%d%H%M%S') - try_strptime(datetime_utc, '%Y-%m-%dT%H:%M:%SZ')
        BETWEEN INTERVAL 0 HOUR AND INTERVAL 48 HOUR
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
, k AS (
  SELECT location_id, sensor_id, value, observed_at,
         CASE WHEN regexp_matches(run_id, '^\d{14}$') THEN try_strptime(run_id, '%Y%m%d%H%M%S') END AS run_at
  FROM m WHERE value IS NOT NULL AND observed_at IS NOT NULL
), h AS (
  SELECT location_id, sensor_id, date_trunc('hour', observed_at) AS hour, avg(value) AS value FROM k
  WHERE run_at IS NOT NULL AND observed_at <= run_at AND observed_at >= run_at - INTERVAL 48 HOUR
  GROUP BY ALL
), b AS (
  SELECT location_id, sensor_id, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY ALL
), g AS (
  SELECT location_id, sensor_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM b
), j AS (
  SELECT g.location_id, g.sensor_id, g.hour, h.value,
    last_value(CASE WHEN h.value IS NOT NULL THEN g.hour END IGNORE NULLS) OVER (PARTITION BY g.location_id, g.sensor_id ORDER BY g.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ph,
    last_value(h.value IGNORE NULLS) OVER (PARTITION BY g.location_id, g.sensor_id ORDER BY g.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    first_value(CASE WHEN h.value IS NOT NULL THEN g.hour END IGNORE NULLS) OVER (PARTITION BY g.location_id, g.sensor_id ORDER BY g.hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nh,
    first_value(h.value IGNORE NULLS) OVER (PARTITION BY g.location_id, g.sensor_id ORDER BY g.hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM g LEFT JOIN h USING (location_id, sensor_id, hour)
)
SELECT location_id, sensor_id, hour,
       CASE WHEN value IS NOT NULL THEN value
            ELSE pv + (nv - pv) * (epoch(hour) - epoch(ph)) / (epoch(nh) - epoch(ph)) END AS value,
       CASE WHEN value IS NOT NULL THEN 'measured' ELSE 'filled' END AS source
FROM j
