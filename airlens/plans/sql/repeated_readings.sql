-- Measurements stored by two or more distinct runs.

SELECT location_id, sensor_id, datetime_utc, count(DISTINCT run_id) AS n_runs, min(run_id) AS first_run_id,
       max(run_id) AS last_run_id, count(DISTINCT value) AS n_values
FROM readings_history WHERE datetime_utc IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT run_id) >= 2
