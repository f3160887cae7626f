-- Per run and location without a usable response, the last attempt.
WITH r AS (
  SELECT DISTINCT response_id, run_id, location_id, status, body, error, fetched_at FROM latest_responses
), k AS (
  SELECT *, CASE
      WHEN status IS NULL OR status <> 200 THEN 'fetch_error'
      WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
      WHEN json_type(body, '$.results') = 'ARRAY' THEN 'ok'
      ELSE 'missing_results' END AS kind
  FROM r
)
SELECT run_id, location_id, response_id, status, kind AS error_kind, error
FROM k
WHERE NOT EXISTS (SELECT 1 FROM k AS g WHERE g.kind = 'ok' AND g.run_id = k.run_id AND g.location_id = k.location_id)
QUALIFY row_number() OVER (PARTITION BY run_id, location_id ORDER BY fetched_at DESC, response_id DESC) = 1
