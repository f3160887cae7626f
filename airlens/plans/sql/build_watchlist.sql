-- A watchlist from the newest catalog and the user's selection.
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
)
SELECT c.location_id, s.City, c.location_name, c.sensors
FROM c JOIN selection s ON c.location_id = s.location_id
