-- One row per measurement of every usable response, watched or not.
WITH r AS (
  SELECT DISTINCT response_id, run_id, location_id, status, body FROM latest_responses
), v AS (
  SELECT * FROM r
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
), m AS (
  SELECT response_id, run_id, location_id, unnest(json_extract(body, '$.results[*]')) AS e FROM v
)
SELECT response_id, run_id, location_id,
       CASE WHEN json_type(e, '$.locationsId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.locationsId') AS BIGINT) END AS reported_location_id,
       CASE WHEN json_type(e, '$.sensorsId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.sensorsId') AS BIGINT) END AS sensor_id,
       json_extract_string(e, '$.datetime.utc') AS datetime_utc,
       json_extract_string(e, '$.datetime.local') AS datetime_local,
       CASE WHEN json_type(e, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.value') AS DOUBLE) END AS value
FROM m
