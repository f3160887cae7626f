-- Watchlist entries that no longer fit the newest catalog, with the first problem found.
WITH p AS (
  SELECT * FROM location_pages
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY crawl_id, country_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
), e AS (
  SELECT crawl_id, page, unnest(json_extract(body, '$.results[*]')) AS e FROM p
), a AS (
  SELECT crawl_id, CAST(json_extract(e, '$.id') AS BIGINT) AS location_id,
         json_extract_string(e, '$.name') AS location_name,
         CASE WHEN json_type(e, '$.sensors') = 'ARRAY' THEN
           list_transform(json_extract(e, '$.sensors[*]'),
                          lambda s: {'sensor_id': CAST(json_extract(s, '$.id') AS BIGINT), 'sensor_name': json_extract_string(s, '$.name')})
         END AS sensors
  FROM e
  QUALIFY row_number() OVER (PARTITION BY crawl_id, location_id ORDER BY page) = 1
)
, cat AS (
  SELECT location_id, sensors FROM a
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY crawl_id DESC) = 1
      AND crawl_id = (SELECT max(crawl_id) FROM location_pages)
), cs AS (
  SELECT location_id, s.sensor_id AS sensor_id, list(s.sensor_name) AS names
  FROM (SELECT location_id, unnest(sensors) AS s FROM cat) GROUP BY ALL
), el AS (
  SELECT location_id, s.sensor_id AS sensor_id, s.sensor_name AS sensor_name, count(*) AS n, false AS row_level
  FROM (SELECT location_id, unnest(sensors) AS s FROM watchlist) GROUP BY ALL
), er AS (
  SELECT location_id, CAST(NULL AS BIGINT) AS sensor_id, CAST(NULL AS VARCHAR) AS sensor_name, count(*) AS n, true AS row_level
  FROM watchlist WHERE sensors IS NULL OR len(sensors) = 0 GROUP BY ALL
), ent AS (SELECT * FROM el UNION ALL SELECT * FROM er
), j AS (
  SELECT ent.*, (SELECT count(*) FROM cat WHERE cat.location_id = ent.location_id) > 0 AS known, cs.names
  FROM ent LEFT JOIN cs ON cs.location_id = ent.location_id AND cs.sensor_id = ent.sensor_id
), pr AS (
  SELECT *, CASE
      WHEN NOT known THEN 'unknown_location'
      WHEN row_level THEN 'no_sensors'
      WHEN names IS NULL THEN 'unknown_sensor'
      WHEN sensor_name IS NULL OR NOT list_contains(names, sensor_name) THEN 'name_mismatch'
      WHEN n > 1 THEN 'duplicate' END AS problem
  FROM j
)
SELECT location_id, sensor_id, sensor_name, problem
FROM pr, LATERAL (SELECT unnest(range(CASE WHEN problem = 'duplicate' THEN n - 1 ELSE n END))) t
WHERE problem IS NOT NULL
