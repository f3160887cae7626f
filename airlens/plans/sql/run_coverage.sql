-- Per run and City: rows, sensors, sensors with a value and locations.

SELECT run_id, City, count(*) AS n_rows,
       count(DISTINCT {'l': location_id, 's': sensor_id}) AS n_sensors,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN {'l': location_id, 's': sensor_id} END) AS n_valued,
       count(DISTINCT location_id) AS n_locations
FROM readings_history GROUP BY ALL
