-- Each measurement once across runs: the newest run's row, with first run and run count.

WITH h AS (SELECT * FROM readings_history WHERE datetime_utc IS NOT NULL),
st AS (
  SELECT location_id, sensor_id, datetime_utc, min(run_id) AS first_run_id, count(DISTINCT run_id) AS n_runs
  FROM h GROUP BY ALL
), d AS (
  SELECT * FROM h
  QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id, datetime_utc
    ORDER BY run_id DESC, value DESC NULLS LAST, sensor_name DESC NULLS LAST, City DESC NULLS LAST,
             datetime_local DESC NULLS LAST, location_name DESC NULLS LAST) = 1
)
SELECT d.location_id, d.sensor_id, d.datetime_utc, d.location_name, d.City, d.sensor_name, d.datetime_local,
       d.value, d.run_id, st.first_run_id, st.n_runs
FROM d JOIN st USING (location_id, sensor_id, datetime_utc)
