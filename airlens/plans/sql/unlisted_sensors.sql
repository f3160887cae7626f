-- Watched sensors that the newest crawl lacks, with the last crawl that listed them.
WITH v AS (
  SELECT *, crawl_id = (SELECT max(crawl_id) FROM location_pages) AS newest FROM location_pages
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
), p AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, country_id, page ORDER BY fetched_at DESC, response_id DESC) = 1 AS chosen
  FROM v
), l AS (
  SELECT crawl_id, newest AND chosen AS current, unnest(json_extract(body, '$.results[*]')) AS e FROM p
), s AS (
  SELECT crawl_id, current, CAST(json_extract(e, '$.id') AS BIGINT) AS location_id,
         unnest(CAST(json_extract(e, '$.sensors[*].id') AS BIGINT[])) AS sensor_id
  FROM l
), w AS (
  SELECT DISTINCT City, location_id, s.sensor_id AS sensor_id FROM (
    SELECT City, location_id, unnest(sensors) AS s FROM watchlist
    UNION ALL SELECT City, location_id, unnest(sensors) FROM legacy_watchlist)
  WHERE s.sensor_id IS NOT NULL
)
SELECT City, location_id, sensor_id,
       location_id NOT IN (SELECT CAST(json_extract(e, '$.id') AS BIGINT) FROM l WHERE current) AS location_gone,
       (SELECT max(crawl_id) FROM s WHERE s.location_id = w.location_id AND s.sensor_id = w.sensor_id) AS last_listed
FROM w
WHERE NOT EXISTS (SELECT 1 FROM s WHERE current AND s.location_id = w.location_id AND s.sensor_id = w.sensor_id)
