-- Stored readings above a limit of their parameter and unit.

SELECT h.location_id, h.location_name, h.City, h.sensor_id, h.sensor_name, h.datetime_utc, h.datetime_local, h.value, h.run_id, l.parameter, l.unit, l.threshold
FROM (SELECT *, CASE WHEN strpos(sensor_name, ' ') > 0 THEN substr(sensor_name, 1, strpos(sensor_name, ' ') - 1) ELSE sensor_name END AS parameter,
       CASE WHEN strpos(sensor_name, ' ') > 0 THEN substr(sensor_name, strpos(sensor_name, ' ') + 1) END AS unit FROM readings_history) h
JOIN (SELECT parameter, unit, threshold FROM alert_limits WHERE threshold IS NOT NULL) l ON h.parameter = l.parameter AND h.unit = l.unit
WHERE h.value > l.threshold
