-- Each distinct response classified as usable or as one kind of failure.
WITH r AS (
  SELECT DISTINCT response_id, run_id, location_id, status, body FROM latest_responses
), k AS (
  SELECT *, CASE
      WHEN status IS NULL OR status <> 200 THEN 'fetch_error'
      WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
      WHEN json_type(body, '$.results') = 'ARRAY' THEN 'ok'
      ELSE 'missing_results' END AS kind
  FROM r
)
SELECT response_id, run_id, location_id, kind,
       CASE WHEN kind = 'ok' THEN CAST(json_array_length(body, '$.results') AS INTEGER) END AS n_results
FROM k
