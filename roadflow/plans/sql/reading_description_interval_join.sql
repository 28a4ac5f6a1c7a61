-- Readings paired with every description of the sensor loaded 0 to 120 s after publication.
SELECT r.sensor_id, r.descriptive_id, r.vehicle_class, r.vehicles_number, r.generated_date,
       d.load_date AS description_load_date, d.lane, d.latitude, d.longitude
FROM sensor_readings r JOIN sensor_descriptions d
  ON r.sensor_id = d.sensor_id AND r.descriptive_id = d.descriptive_id
 AND d.load_date - r.generated_date BETWEEN INTERVAL 0 SECOND AND INTERVAL 120 SECOND
