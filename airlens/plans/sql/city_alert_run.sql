-- Newest readings above a limit, for the locations selected in five cities.
WITH p AS (
  SELECT * FROM location_pages
  WHERE crawl_id = (SELECT max(crawl_id) FROM location_pages)
    AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY crawl_id, country_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
), e AS (
  SELECT unnest(json_extract(body, '$.results[*]')) AS e FROM p
), c AS (
  SELECT CAST(json_extract(e, '$.id') AS BIGINT) AS location_id,
         json_extract_string(e, '$.name') AS location_name,
         CASE WHEN json_type(e, '$.sensors') = 'ARRAY' THEN
           list_transform(json_extract(e, '$.sensors[*]'),
                          lambda s: {'sensor_id': CAST(json_extract(s, '$.id') AS BIGINT), 'sensor_name': json_extract_string(s, '$.name')})
         END AS sensors
  FROM e
), new_watchlist AS (
  SELECT c.location_id, s.City, c.location_name, c.sensors
  FROM c JOIN selection s ON c.location_id = s.location_id
  WHERE s.City IN ('Kelmora', 'Kelsen', 'Ondvas', 'Kelpur', 'Brikir')
), r AS (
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
  SELECT location_id, City, location_name, unnest(sensors) AS s FROM new_watchlist
), found AS (
  SELECT w.location_id, w.location_name, w.City, w.s.sensor_id AS sensor_id, w.s.sensor_name AS sensor_name,
       mm.datetime_utc, mm.datetime_local, mm.value
  FROM w JOIN mm ON w.location_id = mm.location_id AND w.s.sensor_id = mm.sensor_id
)
SELECT f.*, (SELECT max(run_id) FROM latest_responses) AS run_id, a.parameter, a.unit, a.threshold
FROM found f JOIN alert_limits a ON f.sensor_name = a.parameter || ' ' || a.unit AND f.value > a.threshold
