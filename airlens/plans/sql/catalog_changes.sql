-- Locations added, removed, renamed or with changed sensor sets between consecutive crawls.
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
, b AS (
  SELECT crawl_id, location_id, location_name,
         coalesce(list_sort(list_distinct(list_transform(sensors, lambda s: s.sensor_id))), []) AS ids
  FROM a
), c AS (
  SELECT crawl_id, lag(crawl_id) OVER (ORDER BY crawl_id) AS prev FROM (SELECT DISTINCT crawl_id FROM location_pages)
), pairs AS (SELECT * FROM c WHERE prev IS NOT NULL),
later AS (SELECT pairs.crawl_id, pairs.prev, b.location_id, b.location_name, b.ids FROM pairs JOIN b ON b.crawl_id = pairs.crawl_id),
earlier AS (SELECT pairs.crawl_id, pairs.prev, b.location_id, b.location_name, b.ids FROM pairs JOIN b ON b.crawl_id = pairs.prev)
SELECT l.crawl_id, l.prev AS previous_crawl_id, l.location_id, 'added' AS change FROM later l
WHERE NOT EXISTS (SELECT 1 FROM earlier r WHERE r.crawl_id = l.crawl_id AND r.location_id = l.location_id)
UNION ALL
SELECT r.crawl_id, r.prev, r.location_id, 'removed' FROM earlier r
WHERE NOT EXISTS (SELECT 1 FROM later l WHERE r.crawl_id = l.crawl_id AND r.location_id = l.location_id)
UNION ALL
SELECT l.crawl_id, l.prev, l.location_id, 'renamed' FROM later l JOIN earlier r USING (crawl_id, location_id)
WHERE l.location_name IS DISTINCT FROM r.location_name
UNION ALL
SELECT l.crawl_id, l.prev, l.location_id, 'sensors_changed' FROM later l JOIN earlier r USING (crawl_id, location_id)
WHERE l.ids <> r.ids
