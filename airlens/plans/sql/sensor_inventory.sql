-- Sensors and locations per country, parameter and unit in the newest crawl.
WITH p AS (
  SELECT * FROM location_pages
  WHERE crawl_id = (SELECT max(crawl_id) FROM location_pages)
    AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY crawl_id, country_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
), e AS (
  SELECT country_id, unnest(json_extract(body, '$.results[*]')) AS e FROM p
), s AS (
  SELECT country_id, CAST(json_extract(e, '$.id') AS BIGINT) AS location_id,
         unnest(json_extract(e, '$.sensors[*]')) AS s
  FROM e WHERE json_type(e, '$.sensors') = 'ARRAY'
), n AS (
  SELECT country_id, location_id, CAST(json_extract(s, '$.id') AS BIGINT) AS sensor_id,
         json_extract_string(s, '$.name') AS name FROM s
)
SELECT country_id,
       CASE WHEN strpos(name, ' ') > 0 THEN substr(name, 1, strpos(name, ' ') - 1) ELSE name END AS parameter,
       CASE WHEN strpos(name, ' ') > 0 THEN substr(name, strpos(name, ' ') + 1) END AS unit,
       count(DISTINCT sensor_id) AS n_sensors, count(DISTINCT location_id) AS n_locations
FROM n GROUP BY ALL
