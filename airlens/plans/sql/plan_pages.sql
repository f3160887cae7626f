-- The pages each crawl and country must fetch, from page 1's metadata.
WITH p AS (
  SELECT * FROM location_pages
  WHERE page = 1 AND status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY crawl_id, country_id ORDER BY fetched_at DESC, response_id DESC) = 1
), m AS (
  SELECT crawl_id, country_id,
         TRY_CAST(trim(json_extract_string(body, '$.meta.found')) AS BIGINT) AS found,
         TRY_CAST(trim(json_extract_string(body, '$.meta.limit')) AS BIGINT) AS page_limit
  FROM p
)
SELECT crawl_id, country_id, CAST(g.page AS BIGINT) AS page
FROM m, LATERAL (SELECT unnest(generate_series(1, greatest(1, CAST(ceil(found / page_limit) AS BIGINT)))) AS page) g
