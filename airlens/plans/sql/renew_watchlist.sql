-- One row per location with the watched sensors that the newest crawl still lists.
WITH p AS (
  SELECT * FROM location_pages
  WHERE crawl_id = (SELECT max(crawl_id) FROM location_pages)
    AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY crawl_id, country_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
), e AS (
  SELECT unnest(json_extract(body, '$.results[*]')) AS e FROM p
), c AS (
  SELECT CAST(json_extract(e, '$.id') AS BIGINT) AS location_id, json_extract_string(e, '$.name') AS name,
         json_extract(e, '$.sensors[*]') AS sensors
  FROM e
), s AS (
  SELECT location_id, CAST(json_extract(x, '$.id') AS BIGINT) AS sensor_id, min(json_extract_string(x, '$.name')) AS sensor_name
  FROM (SELECT location_id, unnest(sensors) AS x FROM c) GROUP BY ALL
), w AS (
  SELECT location_id, City, sensors, 1 AS list FROM watchlist
  UNION ALL SELECT location_id, City, sensors, 2 FROM legacy_watchlist
), u AS (
  SELECT DISTINCT location_id, x.sensor_id AS sensor_id FROM (SELECT location_id, unnest(sensors) AS x FROM w)
), k AS (
  SELECT location_id, list({'sensor_id': sensor_id, 'sensor_name': sensor_name} ORDER BY sensor_id) AS sensors
  FROM s JOIN u USING (location_id, sensor_id) GROUP BY location_id
)
SELECT location_id,
       coalesce((SELECT min(City) FROM w WHERE w.location_id = k.location_id AND list = 1),
                (SELECT min(City) FROM w WHERE w.location_id = k.location_id AND list = 2)) AS City,
       (SELECT min(name) FROM c WHERE c.location_id = k.location_id) AS location_name, sensors
FROM k
