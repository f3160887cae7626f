-- Readings more than 24 hours old when their run collected them, or dated after it.

SELECT location_id, sensor_id, run_id, observed_at, value, age_hours FROM (
  SELECT *, (epoch_us(run_at) - epoch_us(observed_at)) / 3600000000.0 AS age_hours FROM (
    SELECT *, CASE WHEN regexp_matches(datetime_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN try_strptime(datetime_utc, '%Y-%m-%dT%H:%M:%SZ') END AS observed_at,
           CASE WHEN regexp_matches(run_id, '^\d{14}$') THEN try_strptime(run_id, '%Y%m%d%H%M%S') END AS run_at
    FROM readings_history))
WHERE run_at IS NOT NULL AND observed_at IS NOT NULL AND (age_hours > 24 OR age_hours < 0)
