-- Watched sensors of the newest run without a reading, and why.
WITH r AS (
  SELECT DISTINCT response_id, run_id, location_id, status, body, fetched_at FROM latest_responses
), cur AS (
  SELECT * FROM r
  WHERE run_id = (SELECT max(run_id) FROM latest_responses)
    AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC) = 1
), reported AS (
  SELECT DISTINCT location_id, CAST(json_extract(e, '$.sensorsId') AS BIGINT) AS sensor_id
  FROM (SELECT location_id, unnest(json_extract(body, '$.results[*]')) AS e FROM cur)
  WHERE json_type(e, '$.sensorsId') IN ('BIGINT', 'UBIGINT')
), w AS (
  SELECT DISTINCT location_id, s.sensor_id AS sensor_id
  FROM (SELECT location_id, unnest(sensors) AS s FROM watchlist) WHERE s.sensor_id IS NOT NULL
)
SELECT w.location_id, w.sensor_id,
       CASE WHEN cur.location_id IS NULL THEN 'no_response' ELSE 'not_reported' END AS reason
FROM w LEFT JOIN cur ON w.location_id = cur.location_id
WHERE NOT EXISTS (SELECT 1 FROM reported p WHERE p.location_id = w.location_id AND p.sensor_id = w.sensor_id)
