-- Sensors alerting in a run but not in the run before it.

WITH a AS (
  SELECT h.run_id, h.location_id, h.sensor_id, l.parameter, l.unit, l.threshold, max(h.value) AS value
  FROM (SELECT *, CASE WHEN strpos(sensor_name, ' ') > 0 THEN substr(sensor_name, 1, strpos(sensor_name, ' ') - 1) ELSE sensor_name END AS parameter,
       CASE WHEN strpos(sensor_name, ' ') > 0 THEN substr(sensor_name, strpos(sensor_name, ' ') + 1) END AS unit FROM readings_history) h
  JOIN (SELECT parameter, unit, threshold FROM alert_limits WHERE threshold IS NOT NULL) l ON h.parameter = l.parameter AND h.unit = l.unit
  WHERE h.value > l.threshold GROUP BY ALL
), r AS (
  SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev FROM (SELECT DISTINCT run_id FROM readings_history)
)
SELECT a.* FROM a JOIN r USING (run_id)
WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.run_id = r.prev AND b.location_id = a.location_id AND b.sensor_id = a.sensor_id
                  AND b.parameter = a.parameter AND b.unit = a.unit AND b.threshold = a.threshold)
