-- Each distinct pair of time texts with its instant and local offset in minutes.

SELECT datetime_utc, datetime_local, CASE WHEN regexp_matches(datetime_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN try_strptime(datetime_utc, '%Y-%m-%dT%H:%M:%SZ') END AS observed_at,
  CASE WHEN regexp_matches(datetime_local, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$')
            AND CAST(substr(datetime_local, 24, 2) AS INTEGER) < 60
       THEN CAST((CASE WHEN substr(datetime_local, 20, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr(datetime_local, 21, 2) AS INTEGER) * 60 + CAST(substr(datetime_local, 24, 2) AS INTEGER)) AS INTEGER)
  END AS offset_minutes
FROM (SELECT DISTINCT datetime_utc, datetime_local FROM readings_history)
