-- Stored readings of every sensor whose name starts with 'pm25 '.

SELECT * FROM readings_history
WHERE sensor_id IN (SELECT sensor_id FROM readings_history WHERE starts_with(sensor_name, 'pm25 '))
