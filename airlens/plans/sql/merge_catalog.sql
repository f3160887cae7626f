-- Catalog after upserting every crawl oldest first: the latest listing of each location wins.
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
SELECT location_id, location_name, sensors,
       min(crawl_id) OVER (PARTITION BY location_id) AS first_crawl_id, crawl_id AS last_crawl_id
FROM a
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY crawl_id DESC) = 1
