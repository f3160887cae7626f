-- Levels of gases per City in µg/m³; parts per billion are converted.
WITH d AS (
  SELECT * FROM readings_history
  QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id, datetime_utc
    ORDER BY run_id DESC NULLS LAST, value DESC NULLS LAST, City NULLS LAST, sensor_name NULLS LAST) = 1
), mass(parameter, grams) AS (
  VALUES ('no', 30.01::DOUBLE), ('no2', 46.01), ('o3', 48.00), ('so2', 64.07), ('co', 28.01)
), m AS (
  SELECT City, parameter, sensor_name = parameter || ' ppb' AS ppb, value, grams
  FROM d JOIN mass ON sensor_name IN (parameter || ' ppb', parameter || ' µg/m³', parameter || ' μg/m³')
  WHERE value IS NOT NULL AND try_strptime(datetime_utc, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
), l AS (
  SELECT *, CASE WHEN ppb THEN value * grams / 24.45 ELSE value END AS level FROM m
)
SELECT City, parameter, count(*) AS n, count(*) FILTER (ppb) AS n_converted,
       avg(level) AS avg_value, min(level) AS min_value, max(level) AS max_value
FROM l GROUP BY City, parameter
