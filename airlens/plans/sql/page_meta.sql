-- Total count and page size from each crawl's first listing page.
WITH p AS (
  SELECT * FROM location_pages
  WHERE page = 1 AND status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY crawl_id, country_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT crawl_id, country_id,
       TRY_CAST(trim(json_extract_string(body, '$.meta.found')) AS BIGINT) AS found,
       TRY_CAST(trim(json_extract_string(body, '$.meta.limit')) AS BIGINT) AS page_limit
FROM p
