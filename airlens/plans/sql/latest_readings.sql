-- Readings of the newest run: watched sensors matched to the measurements of
-- each location's last usable response, labelled from the watchlist.
WITH r AS (
  SELECT DISTINCT response_id, run_id, location_id, status, body, fetched_at FROM latest_responses
), cur AS (
  SELECT * FROM r
  WHERE run_id = (SELECT max(run_id) FROM latest_responses)
    AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC) = 1
), m AS (
  SELECT location_id, unnest(json_extract(body, '$.results[*]')) AS e FROM cur
), mm AS (
  SELECT location_id,
         CASE WHEN json_type(e, '$.sensorsId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.sensorsId') AS BIGINT) END AS sensor_id,
         json_extract_string(e, '$.datetime.utc') AS datetime_utc,
         json_extract_string(e, '$.datetime.local') AS datetime_local,
         CASE WHEN json_type(e, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.value') AS DOUBLE) END AS value
  FROM m
), w AS (
  SELECT location_id, City, location_name, unnest(sensors) AS s FROM watchlist
)
SELECT w.location_id, w.location_name, w.City, w.s.sensor_id AS sensor_id, w.s.sensor_name AS sensor_name,
       mm.datetime_utc, mm.datetime_local, mm.value
FROM w JOIN mm ON w.location_id = mm.location_id AND w.s.sensor_id = mm.sensor_id
