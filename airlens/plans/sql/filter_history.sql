-- Stored readings observed in May 2025, with their instant.

SELECT * FROM (SELECT *, CASE WHEN regexp_matches(datetime_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN try_strptime(datetime_utc, '%Y-%m-%dT%H:%M:%SZ') END AS observed_at FROM readings_history)
WHERE observed_at >= TIMESTAMP '2025-05-01 00:00:00' AND observed_at < TIMESTAMP '2025-06-01 00:00:00'
