-- Each sensor's most recent measurement by observation time.

SELECT location_id, sensor_id, location_name, City, sensor_name, observed_at, value, run_id
FROM (SELECT *, CASE WHEN regexp_matches(datetime_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN try_strptime(datetime_utc, '%Y-%m-%dT%H:%M:%SZ') END AS observed_at FROM readings_history)
WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id
  ORDER BY observed_at DESC, run_id DESC, value DESC NULLS LAST, datetime_local DESC NULLS LAST,
           City DESC NULLS LAST, location_name DESC NULLS LAST, sensor_name DESC NULLS LAST) = 1
