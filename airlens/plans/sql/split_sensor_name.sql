-- Each distinct sensor name split into parameter and unit.

SELECT sensor_name, CASE WHEN strpos(sensor_name, ' ') > 0 THEN substr(sensor_name, 1, strpos(sensor_name, ' ') - 1) ELSE sensor_name END AS parameter,
       CASE WHEN strpos(sensor_name, ' ') > 0 THEN substr(sensor_name, strpos(sensor_name, ' ') + 1) END AS unit
FROM (SELECT DISTINCT sensor_name FROM readings_history WHERE sensor_name IS NOT NULL)
